-- uses: campaigns_due, event_surroundings, point_cells
SELECT campaign_id, device_id, event_ts, point_cells.cell_id, list_intersect(segments, target_segments) AS matched
FROM event_surroundings
JOIN point_cells USING (latitude, longitude)
JOIN campaigns_due ON resolution = cell_resolution AND event_ts::DATE BETWEEN start_date AND end_date
WHERE NOT is_as_of AND error_message = '' AND list_has_any(segments, target_segments)
