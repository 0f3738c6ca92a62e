-- uses: parsed_lines, line_fields
SELECT source_file, line_no, dataset_id, raw_line, record IS NULL AS is_corrupt, coalesce(names, []) AS filled_fields
FROM parsed_lines
LEFT JOIN (
    SELECT source_file, line_no, list_sort(list(name)) AS names FROM line_fields GROUP BY ALL
) USING (source_file, line_no)
WHERE dataset_id != 'order_drops'
