WITH named AS (SELECT file_path, string_split(file_path, '/')[-1] AS file_name FROM invoice_files),
claims AS (
    SELECT file_path, supplier_id
    FROM named, (SELECT * FROM supplier_terms WHERE is_active AND filename_pattern != '')
    WHERE try(regexp_matches(file_name, filename_pattern, 'i'))
)
SELECT file_path, file_name, min(supplier_id) AS supplier_id, count(supplier_id) AS match_count
FROM named LEFT JOIN claims USING (file_path) GROUP BY ALL
