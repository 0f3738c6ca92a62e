-- uses: parsed_lines
-- The hash spells amounts from ten million up with an exponent, as Spark does.
SELECT *, md5(
    left(to_json({order_id: order_id, customer_id: customer_id, status: status}), -1) || ',"amount":' || CASE
        WHEN abs(amount) >= 1e7 THEN regexp_replace(printf('%.14E', amount), '(\.\d+?)0*E\+0?', '\1E')
        ELSE coalesce(amount::VARCHAR, 'null')
    END || '}'
) AS row_hash
FROM (
    SELECT source_file, line_no, record ->> 'order_id' AS order_id, record ->> 'customer_id' AS customer_id,
        record ->> 'product_id' AS product_id,
        try_cast(regexp_extract(record ->> 'amount', '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS amount,
        record ->> 'status' AS status, record ->> 'order_date_str' AS order_date_str,
        record ->> 'channel' AS channel, record ->> 'region' AS region,
        try_cast(regexp_extract(record ->> 'fulfilled_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS fulfilled_date,
        ingest_ts, ingest_ts::DATE AS ingest_date
    FROM parsed_lines WHERE dataset_id = 'order_drops' AND record IS NOT NULL
)
