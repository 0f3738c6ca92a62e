-- uses: poi_history, point_cells, ring_steps
SELECT concat_ws(':', 11, q + dq, r + dr) AS cell_id, q + dq AS q, r + dr AS r, dq = 0 AND dr = 0 AS is_own_cell,
    poi_id, poi_category, eff_from, eff_to, crnt_flag
FROM poi_history JOIN point_cells USING (latitude, longitude), ring_steps
WHERE resolution = 11
