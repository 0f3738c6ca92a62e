-- uses: parsed_lines
-- One row per line and top-level field that has a value.
SELECT *, record -> name AS field_value, CASE json_type(record -> name)
    WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
    ELSE 'number'
END AS kind
FROM (
    SELECT *, unnest(json_keys(record)) AS name, generate_subscripts(json_keys(record), 1) AS field_no
    FROM parsed_lines WHERE dataset_id != 'order_drops'
)
WHERE (record ->> name) IS NOT NULL
