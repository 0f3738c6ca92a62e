-- uses: curated_orders
SELECT order_date, region, channel, product_category, customer_tier, count(*) AS order_count,
    (sum(amount::DECIMAL(18, 2)) FILTER (status = 'COMPLETED'))::DOUBLE AS completed_revenue,
    (sum(amount::DECIMAL(18, 2)) FILTER (status = 'PENDING'))::DOUBLE AS pending_revenue,
    (sum(1) FILTER (status = 'FAILED'))::BIGINT AS failed_orders,
    avg(days_to_fulfil) AS avg_fulfilment_days, count(DISTINCT customer_id) AS unique_customers
FROM curated_orders GROUP BY ALL
