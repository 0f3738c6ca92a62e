-- uses: event_segments_as_of
WITH observations AS (
    SELECT DISTINCT device_id, cell_id, segments, area_type, nearby_poi_count, primary_poi_category,
        event_ts::DATE::TIMESTAMP AS eff_from
    FROM event_segments_as_of
), changes AS (
    SELECT * FROM observations
    QUALIFY segments IS DISTINCT FROM lag(segments) OVER (PARTITION BY device_id, cell_id ORDER BY eff_from)
)
SELECT *, lead(eff_from) OVER (PARTITION BY device_id, cell_id ORDER BY eff_from) AS eff_to, eff_to IS NULL AS crnt_flag
FROM changes
