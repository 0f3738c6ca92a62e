-- uses: bronze_orders
SELECT order_id, trim(customer_id, ' ') AS customer_id, trim(product_id, ' ') AS product_id,
    round(amount::VARCHAR::DECIMAL(28, 10), 2)::VARCHAR::DOUBLE AS amount, upper(trim(status, ' ')) AS status,
    try_cast(regexp_extract(order_date_str, '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date,
    upper(trim(channel, ' ')) AS channel, upper(trim(region, ' ')) AS region, fulfilled_date,
    upper(trim(status, ' ')) IN ('DELIVERED', 'COMPLETED') AS is_fulfilled, ingest_ts
FROM bronze_orders WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC, source_file DESC, line_no DESC) = 1
