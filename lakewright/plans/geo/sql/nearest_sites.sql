-- uses: events_silver
WITH distances AS NOT MATERIALIZED (
    SELECT event_id, site.cell_site_id, 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(site.latitude - event.latitude) / 2), 2)
        + cos(radians(site.latitude)) * cos(radians(event.latitude))
        * pow(sin(radians(site.longitude - event.longitude) / 2), 2)
    ))) AS distance_m
    FROM events_silver AS event, (
        SELECT latitude, longitude, min(cell_site_id) AS cell_site_id FROM cell_sites
        WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
    ) AS site
), nearest AS (
    SELECT event_id, arg_min(cell_site_id, distance_m) AS cell_site_id, min(distance_m) AS distance_m
    FROM distances GROUP BY event_id
)
SELECT event_id, cell_site_id AS nearest_site_id, site_type, technology_band, distance_m
FROM (SELECT event_id FROM events_silver) LEFT JOIN nearest USING (event_id) LEFT JOIN cell_sites USING (cell_site_id)
