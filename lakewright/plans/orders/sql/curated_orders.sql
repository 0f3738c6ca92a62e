-- uses: silver_orders
SELECT order_id, customer_id, buyer.master_name AS customer_name, buyer.master_class AS customer_tier,
    product_id, item.master_name AS product_name, item.master_class AS product_category,
    amount, status, order_date, channel, region, fulfilled_date, is_fulfilled,
    if(is_fulfilled, fulfilled_date - order_date, NULL)::INTEGER AS days_to_fulfil
FROM silver_orders
LEFT JOIN order_masters AS buyer ON buyer.master_kind = 'customer' AND buyer.master_id = customer_id
LEFT JOIN order_masters AS item ON item.master_kind = 'product' AND item.master_id = product_id
