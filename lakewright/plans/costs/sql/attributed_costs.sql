-- uses: billing_periods, supplier_benchmarks, anomaly_scores
SELECT line_id, asset_id, asset_category, region, supplier_id, cost_amount, billing_month, billing_year, billing_qtr,
    coalesce(cost_centre_id, 'UNASSIGNED') AS cost_centre_id, cost_centre_name, division, budget_code,
    benchmark_cost, cost_variance, cost_variance_pct, is_overspend, z_score, is_anomaly,
    2025 - install_year AS asset_age_years,
    CASE
        WHEN asset_age_years < 5 THEN 'New (0-4 yrs)'
        WHEN asset_age_years < 10 THEN 'Mid-life (5-9 yrs)'
        WHEN asset_age_years < 20 THEN 'Mature (10-19 yrs)'
        WHEN asset_age_years >= 20 THEN 'End-of-life (20+ yrs)'
    END AS age_category
FROM (SELECT line_id, asset_id, asset_category, region, install_year FROM cost_feed)
JOIN billing_periods USING (line_id)
JOIN supplier_benchmarks USING (line_id)
JOIN anomaly_scores USING (line_id)
LEFT JOIN cost_centres USING (region, asset_category)
