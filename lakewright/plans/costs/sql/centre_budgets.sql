-- uses: attributed_costs, exact_costs
SELECT cost_centre_id, cost_centre_name, division, billing_year, sum(cost)::DOUBLE AS total_cost,
    count(DISTINCT asset_id) AS unique_assets, sum(excess)::DOUBLE AS total_variance
FROM attributed_costs JOIN exact_costs USING (line_id) GROUP BY ALL
