-- uses: labelled_values
SELECT * EXCLUDE (method, page_count) FROM labelled_values WHERE method = 'TEXT'
