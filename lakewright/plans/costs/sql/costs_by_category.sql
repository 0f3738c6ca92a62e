-- uses: attributed_costs, exact_costs
SELECT asset_category, billing_year, region, sum(cost)::DOUBLE AS total_cost, count(asset_id) AS asset_count,
    avg(hundredths) / 100 AS avg_variance_pct, count(*) FILTER (is_overspend) AS overspend_count,
    count(*) FILTER (is_anomaly) AS anomaly_count
FROM attributed_costs JOIN exact_costs USING (line_id) GROUP BY ALL
