-- uses: daily_summary
SELECT order_date, channel, sum(completed_revenue::DECIMAL(18, 2))::DOUBLE AS completed_revenue,
    sum(order_count)::BIGINT AS total_orders, avg(avg_fulfilment_days) AS avg_days
FROM daily_summary WHERE order_date >= DATE '2025-05-16' GROUP BY ALL
