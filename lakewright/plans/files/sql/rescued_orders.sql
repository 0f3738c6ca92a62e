-- uses: parsed_lines, line_fields, conformed_orders
WITH misfits AS (
    SELECT source_file, line_no, list_sort(list(name)) AS names,
        '{' || string_agg(to_json(name) || ':' || field_value, ',' ORDER BY name) || '}' AS members
    FROM line_fields JOIN conformed_orders USING (source_file, line_no)
    WHERE NOT CASE
        WHEN name IN ('order_id', 'customer_id', 'product_id', 'status', 'op_type') THEN kind = 'string'
        WHEN name = 'amount' THEN kind = 'number'
        WHEN name = 'quantity' THEN kind = 'number' AND quantity IS NOT NULL
        ELSE name = 'order_ts' AND order_ts IS NOT NULL
    END
    GROUP BY source_file, line_no
)
SELECT source_file, line_no, if(json_type(record -> 'order_id') = 'VARCHAR', record ->> 'order_id', NULL) AS order_id,
    record IS NULL AS is_corrupt, coalesce(names, []) AS rescued_fields, coalesce(members, raw_line) AS rescued_data
FROM parsed_lines LEFT JOIN misfits USING (source_file, line_no)
WHERE dataset_id = 'orders' AND (record IS NULL OR names IS NOT NULL)
