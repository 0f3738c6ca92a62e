-- uses: parsed_lines
WITH records AS (
    SELECT *, [record ->> 'customer_id'] AS parts, [record ->> 'name', record ->> 'email', record ->> 'region'] AS state
    FROM parsed_lines WHERE dataset_id = 'customers'
    UNION ALL
    SELECT *, [record ->> 'product_id', record ->> 'warehouse_id'], [record ->> 'on_hand']
    FROM parsed_lines WHERE dataset_id = 'inventory'
), counted AS (
    SELECT * FROM records WHERE list_count(parts) = len(parts)
    QUALIFY row_number() OVER (PARTITION BY dataset_id, parts, ingest_ts ORDER BY source_file DESC, line_no DESC) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY dataset_id, parts ORDER BY ingest_ts)
)
SELECT dataset_id, array_to_string(parts, '|') AS business_key, source_file, line_no, ingest_ts AS eff_from,
    lead(ingest_ts) OVER (PARTITION BY dataset_id, parts ORDER BY ingest_ts) AS eff_to, eff_to IS NULL AS crnt_flag
FROM changes QUALIFY dataset_id = 'customers' OR eff_to IS NULL
