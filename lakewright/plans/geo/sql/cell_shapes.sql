-- uses: point_cells, ring_steps
SELECT cell_id, centroid_lat, centroid_lng,
    (SELECT list_sort(list(concat_ws(':', 9, q + dq, r + dr))) FROM ring_steps) AS ring,
    list_transform([30, 90, 150, 210, 270, 330], lambda angle: concat_ws(',',
        ((centre_y + edge * sin(radians(angle))) / 111320)::DECIMAL(12, 6),
        ((centre_x + edge * cos(radians(angle))) / (111320 * cos(radians(45))))::DECIMAL(12, 6)
    )) AS boundary
FROM (
    SELECT DISTINCT point_cells.* EXCLUDE (latitude, longitude)
    FROM cost_feed JOIN point_cells USING (latitude, longitude) WHERE resolution = 9
)
