-- uses: cost_map, ring_steps
WITH RECURSIVE hot AS (
    SELECT * FROM cost_map WHERE cell_resolution = 7 AND cost_decile = 1 AND billing_year IS NOT NULL
), links AS (
    SELECT DISTINCT asset_category, billing_year, one, cell_id AS other
    FROM (
        SELECT asset_category, billing_year, cell_id AS one, concat_ws(
            ':', 7, split_part(cell_id, ':', 2)::INTEGER + dq, split_part(cell_id, ':', 3)::INTEGER + dr
        ) AS cell_id
        FROM hot, ring_steps
    ) JOIN hot USING (asset_category, billing_year, cell_id)
), reachable(asset_category, billing_year, cell_id, one) AS (
    SELECT * FROM links
    UNION
    SELECT asset_category, billing_year, cell_id, other FROM reachable JOIN links USING (asset_category, billing_year, one)
)
SELECT asset_category, billing_year, zone_id, count(DISTINCT cell_id) AS cell_count,
    sum(total_cost::VARCHAR::DECIMAL(28, 10))::DOUBLE AS total_cost, sum(asset_count)::BIGINT AS asset_count
FROM hot JOIN (
    SELECT asset_category, billing_year, cell_id, min(one) AS zone_id FROM reachable GROUP BY ALL
) USING (asset_category, billing_year, cell_id)
GROUP BY ALL
