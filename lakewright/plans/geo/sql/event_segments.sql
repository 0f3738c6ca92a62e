-- uses: event_surroundings, point_cells
SELECT event_id, device_id, cell_id, event_ts, ingest_date, mapped_site_id, nearby_poi_count, nearby_poi_categories,
    primary_poi_category, area_type, segments,
    md5(device_id || '||' || cell_id || '||' || coalesce(array_to_string(list_sort(segments), ','), '')) AS row_hash
FROM event_surroundings
LEFT JOIN (
    SELECT cell_id, min(cell_site_id) AS mapped_site_id
    FROM cell_sites JOIN point_cells USING (latitude, longitude) GROUP BY ALL
) USING (cell_id)
WHERE NOT is_as_of
