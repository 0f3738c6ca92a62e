-- uses: labelled_values
WITH chosen AS (
    SELECT file_path, CASE
        WHEN length(regexp_replace(array_to_string(page_texts, ''), '^\s+|\s+$', '', 'g')) >= 100 THEN 'TEXT'
        WHEN page_texts IS NOT NULL THEN 'OCR'
    END AS method
    FROM invoice_files WHERE lower(file_path) LIKE '%.pdf'
)
SELECT file_path, if(page_count IS NULL, 'FAILED', 'SUCCESS') AS status,
    if(page_count IS NULL, NULL, method) AS extraction_method, labelled_values.* EXCLUDE (file_path, method),
    CASE
        WHEN method IS NULL THEN 'The document could not be opened'
        WHEN page_count IS NULL THEN 'The scan could not be recognised'
    END AS error
FROM chosen LEFT JOIN labelled_values USING (file_path, method)
