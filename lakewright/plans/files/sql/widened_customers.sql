-- uses: parsed_lines
SELECT source_file, line_no, record ->> 'customer_id' AS customer_id, record ->> 'name' AS name,
    record ->> 'email' AS email, record ->> 'region' AS region, record ->> 'language' AS language
FROM parsed_lines WHERE dataset_id = 'customers' AND record IS NOT NULL
