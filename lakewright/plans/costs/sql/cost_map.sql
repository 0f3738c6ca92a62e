-- uses: attributed_costs, exact_costs, point_cells
WITH cells AS (
    SELECT cell_id, asset_category, billing_year, region, resolution AS cell_resolution, centroid_lat, centroid_lng,
        sum(cost) AS total, count(asset_id) AS asset_count, count(*) FILTER (is_overspend) AS overspend_count,
        count(*) FILTER (is_anomaly) AS anomaly_count, avg(hundredths) / 100 AS avg_variance_pct,
        count(DISTINCT exact_costs.supplier_id) AS unique_suppliers
    FROM attributed_costs JOIN exact_costs USING (line_id)
    JOIN (SELECT line_id, latitude, longitude FROM cost_feed) USING (line_id)
    JOIN point_cells USING (latitude, longitude)
    WHERE resolution IN (7, 9) GROUP BY ALL
)
SELECT cell_id, asset_category, billing_year, region, cell_resolution, total::VARCHAR::DOUBLE AS total_cost,
    asset_count, overspend_count, anomaly_count, avg_variance_pct, unique_suppliers,
    sign(total) * ((floor(abs(total) * 200)::BIGINT + asset_count) // (2 * nullif(asset_count, 0))) / 100 AS cost_per_asset,
    centroid_lat, centroid_lng,
    (rank() OVER (peers ORDER BY total DESC NULLS LAST))::INTEGER AS cost_rank,
    (ntile(10) OVER (peers ORDER BY total DESC NULLS LAST, cell_id, region NULLS FIRST))::INTEGER AS cost_decile
FROM cells WINDOW peers AS (PARTITION BY cell_resolution, asset_category, billing_year)
