-- uses: parsed_lines, line_fields
WITH payloads AS (
    SELECT source_file, line_no, string_agg(to_json(name) || ':' || field_value, ',' ORDER BY field_no) AS members
    FROM line_fields GROUP BY ALL
)
SELECT source_file, line_no, dataset_id, 'silver.' || dataset_id AS target_table,
    map {'I': 'INSERT', 'INSERT': 'INSERT', 'U': 'UPDATE', 'UPDATE': 'UPDATE', 'D': 'DELETE', 'DELETE': 'DELETE'}[
        upper(trim(coalesce(if(dataset_id = 'orders', record ->> 'op_type', NULL), 'I'), ' '))
    ] AS operation,
    raw_line, ingest_ts, ingest_ts::DATE AS ingest_date,
    md5(to_json({
        dataset_id: dataset_id, source_file: source_file,
        payload: if(dataset_id = 'orders', raw_line, concat('{', members, '}'))
    })) AS row_hash
FROM parsed_lines LEFT JOIN payloads USING (source_file, line_no)
WHERE dataset_id != 'order_drops' AND record IS NOT NULL AND operation IS NOT NULL
