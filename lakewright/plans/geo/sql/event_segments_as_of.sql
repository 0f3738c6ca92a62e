-- uses: event_surroundings
SELECT event_id, device_id, cell_id, event_ts, nearby_poi_count, primary_poi_category, area_type, segments
FROM event_surroundings WHERE is_as_of
