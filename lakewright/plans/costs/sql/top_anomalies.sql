-- uses: attributed_costs
SELECT line_id, asset_id, asset_category, supplier_id, cost_amount, benchmark_cost, cost_variance, cost_variance_pct,
    z_score, region, billing_period
FROM attributed_costs JOIN (SELECT line_id, billing_period FROM cost_feed) USING (line_id)
WHERE is_anomaly AND billing_year >= 2023 ORDER BY z_score DESC, line_id LIMIT 50
