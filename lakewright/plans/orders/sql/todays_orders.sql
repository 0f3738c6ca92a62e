-- uses: curated_orders
SELECT order_id, customer_id, customer_name, product_name, amount, status, channel, region, order_date,
    is_fulfilled, days_to_fulfil
FROM curated_orders WHERE order_date = DATE '2025-06-15'
