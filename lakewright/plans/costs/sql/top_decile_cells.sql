-- uses: cost_map
SELECT cell_id, asset_category, region, billing_year, total_cost, asset_count, cost_per_asset, centroid_lat,
    centroid_lng, cost_rank, cost_decile
FROM cost_map WHERE cell_resolution = 7 AND billing_year = 2024 AND cost_decile = 1
