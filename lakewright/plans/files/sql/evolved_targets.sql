-- uses: latest_file_orders, customer_history, multiplexed_records, parsed_lines, conformed_orders
WITH versions AS (
    SELECT 'orders' AS dataset_id, order_id AS business_key, updated_at AS version_ts FROM latest_file_orders
    UNION ALL SELECT 'customers', customer_id, eff_from FROM customer_history
), setting AS (
    SELECT dataset_id, record ->> if(dataset_id = 'orders', 'order_id', 'customer_id') AS business_key,
        ingest_ts AS version_ts, record, source_file, line_no
    FROM parsed_lines SEMI JOIN multiplexed_records USING (source_file, line_no)
    QUALIFY row_number() OVER (PARTITION BY dataset_id, business_key, ingest_ts ORDER BY source_file DESC, line_no DESC) = 1
)
SELECT dataset_id, business_key, version_ts,
    if(json_type(record -> 'channel') = 'VARCHAR', record ->> 'channel', NULL) AS channel,
    if(json_type(record -> 'language') = 'VARCHAR', record ->> 'language', NULL) AS language,
    try_cast(regexp_extract((record -> 'gift')::VARCHAR, '^(true|false)$') AS BOOLEAN) AS gift,
    try_cast(regexp_extract((record -> 'qty')::VARCHAR, '^-?\d+$') AS BIGINT) AS qty,
    try_cast(regexp_extract((record -> '$.delivery.days')::VARCHAR, '^-?\d+$') AS BIGINT) AS delivery_days,
    [
        name FOR name IN [if(amount IS NULL, 'amount', ''), if(order_ts IS NULL, 'order_ts', ''), if(quantity IS NULL, 'quantity', '')]
        IF dataset_id = 'orders' AND name != '' AND (record ->> name) IS NOT NULL
    ] AS rescued_fields,
    [record ->> name FOR name IN rescued_fields] AS rescued_values
FROM versions JOIN setting USING (dataset_id, business_key, version_ts) LEFT JOIN conformed_orders USING (source_file, line_no)
