-- uses: events_silver, poi_reach
SELECT event_id, poi_id, device_id, cell_id, poi_category
FROM events_silver LEFT JOIN (SELECT * FROM poi_reach WHERE crnt_flag AND is_own_cell) USING (cell_id)
