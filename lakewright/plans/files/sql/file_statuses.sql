-- uses: file_lines, multiplexed_records
SELECT file_path, split_part(file_path, '/', 1) AS dataset_id, if(file_text IS NULL, 'FAILED', 'DONE') AS status,
    coalesce(strlen(file_text), 0) AS file_size, coalesce(loaded, 0) AS loaded_rows,
    coalesce(lines, 0) - coalesce(loaded, 0) AS rejected_rows,
    if(file_text IS NULL, 'The file could not be read', '') AS error
FROM landing_files
LEFT JOIN (SELECT source_file AS file_path, count(*) AS lines FROM file_lines GROUP BY ALL) USING (file_path)
LEFT JOIN (SELECT source_file AS file_path, count(*) AS loaded FROM multiplexed_records GROUP BY ALL) USING (file_path)
WHERE regexp_full_match(file_path, 'orders/.*\.json|(customers|inventory)/.*\.csv')
