-- uses: parsed_lines
WITH return_lines AS (
    SELECT string_split(unnest(string_split_regex(regexp_replace(file_text, '^\x{feff}', ''), '\r?\n')), ',') AS items
    FROM landing_files WHERE starts_with(file_path, 'returns/') AND ends_with(file_path, '.csv')
), records AS (
    SELECT dataset_id, record FROM parsed_lines WHERE record IS NOT NULL
    UNION ALL SELECT 'returns', to_json({_c0: nullif(items[1], ''), _c1: nullif(items[2], '')})
    FROM return_lines WHERE len(items) = 2
), filled AS (
    SELECT dataset_id, column_name, lines, record ->> column_name AS text,
        if(dataset_id = 'orders', (record -> column_name)::VARCHAR, text) AS literal,
        json_type(record -> column_name) AS kind
    FROM (
        SELECT *, unnest(json_keys(record)) AS column_name
        FROM (SELECT *, count(*) OVER (PARTITION BY dataset_id) AS lines FROM records)
    )
    WHERE text IS NOT NULL AND NOT (dataset_id = 'order_drops' AND text = 'n/a')
)
SELECT dataset_id, column_name, CASE
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(literal IN ('true', 'false')) THEN 'boolean'
        WHEN bool_and(try_cast(regexp_extract(literal, '^-?(0|[1-9]\d*)$') AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(literal, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) IS NOT NULL) THEN 'date'
        WHEN bool_and(try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):.*') AS TIMESTAMP) IS NOT NULL)
            THEN 'timestamp'
        ELSE 'string'
    END AS data_type,
    count(*) AS filled_rows, max(lines) - count(*) AS null_rows,
    if(data_type IN ('bigint', 'double'), sum(try_cast(text AS DOUBLE)), NULL) AS number_total
FROM filled GROUP BY dataset_id, column_name
