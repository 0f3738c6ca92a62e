-- uses: curated_orders
SELECT order_id, customer_id, customer_name, amount, region, order_date
FROM curated_orders WHERE status = 'FAILED' AND order_date >= DATE '2025-06-08'
