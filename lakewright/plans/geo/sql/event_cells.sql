-- uses: point_cells
SELECT event_id, latitude, longitude, cell_r7, cell_r9, cell_r11
FROM network_events
LEFT JOIN (
    SELECT latitude, longitude, min(cell_id) FILTER (resolution = 7) AS cell_r7,
        min(cell_id) FILTER (resolution = 9) AS cell_r9, min(cell_id) FILTER (resolution = 11) AS cell_r11
    FROM point_cells GROUP BY ALL
) USING (latitude, longitude)
