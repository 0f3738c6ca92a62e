-- uses: multiplexed_records, conformed_orders
WITH counted AS (
    SELECT *, if(operation = 'DELETE', [], [customer_id, amount::VARCHAR, status]) AS state
    FROM conformed_orders JOIN multiplexed_records USING (source_file, line_no) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, ingest_ts ORDER BY source_file DESC, line_no DESC) = 1
), changes AS (
    SELECT * FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY order_id ORDER BY ingest_ts)
)
SELECT order_id, customer_id, product_id, quantity, amount, status, order_ts, ingest_ts AS updated_at
FROM changes QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingest_ts DESC) = 1 AND operation != 'DELETE'
