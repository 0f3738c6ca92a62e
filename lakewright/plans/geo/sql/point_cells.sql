-- The cell of every point in the source tables at resolutions 7 to 11: the nearest of four centres.
WITH points AS (
    SELECT latitude, longitude FROM network_events
    UNION SELECT latitude, longitude FROM poi_staging
    UNION SELECT latitude, longitude FROM cell_sites
    UNION SELECT latitude, longitude FROM cost_feed
), projected AS (
    SELECT *, 111320 * cos(radians(45)) * longitude AS x, 111320 * latitude AS y,
        25 * pow(sqrt(7), 11 - resolution) AS edge
    FROM points, range(7, 12) AS resolutions(resolution)
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), candidates AS (
    SELECT *, floor(y / (1.5 * edge))::BIGINT + dr AS r, floor(x / (sqrt(3) * edge) - r / 2)::BIGINT + dq AS q,
        edge * sqrt(3) * (q + r / 2) AS centre_x, 1.5 * edge * r AS centre_y
    FROM projected, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS corners(dq, dr)
)
SELECT latitude, longitude, resolution::INTEGER AS resolution, q, r, edge, centre_x, centre_y,
    concat_ws(':', resolution, q, r) AS cell_id,
    centre_y / 111320 AS centroid_lat, centre_x / (111320 * cos(radians(45))) AS centroid_lng
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY latitude, longitude, resolution ORDER BY pow(x - centre_x, 2) + pow(y - centre_y, 2), centre_x
) = 1
