SELECT * REPLACE (coalesce(cell_resolution, 11) AS cell_resolution), concat_ws('; ',
    if(start_date <= end_date, NULL, 'start_date and end_date must be set and in order'),
    if(list_count(target_segments) > 0, NULL, 'target_segments must name a segment'),
    if(coalesce(cell_resolution, 11) BETWEEN 7 AND 11, NULL, 'cell_resolution must be 7 to 11')
) AS error_message
FROM campaigns WHERE is_active AND run_date = DATE '2025-06-15'
