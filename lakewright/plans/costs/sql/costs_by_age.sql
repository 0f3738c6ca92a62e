-- uses: attributed_costs, exact_costs
SELECT age_category, asset_category, count(asset_id) AS asset_count, avg(cost) AS avg_cost,
    sum(cost)::DOUBLE AS total_cost, count(*) FILTER (is_overspend) AS overspend_assets
FROM attributed_costs JOIN exact_costs USING (line_id) WHERE billing_year = 2024 GROUP BY ALL
