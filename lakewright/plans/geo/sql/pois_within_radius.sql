-- uses: events_silver, current_poi_list
WITH in_range AS (
    SELECT event_id, poi_category, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(poi.latitude - event.latitude) / 2), 2)
        + cos(radians(poi.latitude)) * cos(radians(event.latitude))
        * pow(sin(radians(poi.longitude - event.longitude) / 2), 2)
    ))) AS metres
    FROM events_silver AS event
    JOIN current_poi_list AS poi ON poi.latitude BETWEEN event.latitude - 0.005 AND event.latitude + 0.005
    WHERE poi.latitude BETWEEN -90 AND 90 AND poi.longitude BETWEEN -180 AND 180 AND metres <= 500
)
SELECT event_id, count(metres) AS poi_count, list_sort(list_distinct(list(poi_category))) AS poi_categories,
    min(metres) AS nearest_poi_m
FROM events_silver LEFT JOIN in_range USING (event_id) GROUP BY event_id
