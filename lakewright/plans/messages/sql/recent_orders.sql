-- uses: latest_orders
SELECT * EXCLUDE (quantity) FROM latest_orders WHERE status != 'CANCELLED'
ORDER BY order_ts DESC NULLS LAST, order_id LIMIT 100
