-- uses: target_versions
SELECT business_key AS order_id, payload ->> 'customer_id' AS customer_id, payload ->> 'product_id' AS product_id,
    try_cast(regexp_extract(payload -> 'quantity', '^-?\d+$') AS INTEGER) AS quantity,
    try_cast((payload -> 'amount')::VARCHAR AS DOUBLE) AS amount, payload ->> 'status' AS status,
    make_timestamp(epoch_us(try_cast(regexp_replace(
        regexp_extract(payload ->> 'order_ts', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):.*'), '(T[0-9:.]+)$', '\1Z'
    ) AS TIMESTAMPTZ))) AS order_ts,
    eff_from AS updated_at
FROM target_versions WHERE target_table = 'orders'
