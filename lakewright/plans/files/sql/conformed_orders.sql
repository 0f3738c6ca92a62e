-- uses: parsed_lines
SELECT source_file, line_no, record ->> 'order_id' AS order_id, record ->> 'customer_id' AS customer_id,
    record ->> 'product_id' AS product_id,
    try_cast(regexp_extract(record ->> 'quantity', '^[+-]?\d+$') AS INTEGER) AS quantity,
    try_cast(if(
        json_type(record -> 'amount') = 'VARCHAR',
        regexp_extract(record ->> 'amount', '^[+-]?\d+(\.\d+)?$'), record ->> 'amount'
    ) AS DOUBLE) AS amount,
    record ->> 'status' AS status,
    make_timestamp(epoch_us(try_cast(regexp_replace(
        regexp_extract(record ->> 'order_ts', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):.*'), '(T[0-9:.]+)$', '\1Z'
    ) AS TIMESTAMPTZ))) AS order_ts
FROM parsed_lines WHERE dataset_id = 'orders' AND record IS NOT NULL
