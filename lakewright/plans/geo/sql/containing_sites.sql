-- uses: events_silver
WITH polygons AS (
    SELECT cell_site_id, unnest([false, true]) AS is_indoor, unnest([voronoi_polygon_wkt, sub_voronoi_polygon_wkt]) AS wkt
    FROM cell_sites
), rings AS (
    SELECT cell_site_id, is_indoor, generate_subscripts(texts, 1) AS ring, list_transform(
        string_split(unnest(texts), ','), lambda corner: try_cast(string_split(trim(corner), ' ') AS DOUBLE[])
    ) AS corners
    FROM (SELECT *, regexp_extract_all(wkt, '\(([^()]+)\)', 1) AS texts FROM polygons)
    WHERE regexp_full_match(wkt, 'POLYGON ?\(\([-0-9., ]+\)(, ?\([-0-9., ]+\))*\)')
), usable AS (
    SELECT *, list_transform(corners, lambda corner: corner[1]) AS xs, list_transform(corners, lambda corner: corner[2]) AS ys
    FROM rings QUALIFY bool_and(len(corners) >= 4 AND corners[1] = corners[-1]) OVER (PARTITION BY cell_site_id, is_indoor)
), edges AS (
    SELECT event_id, cell_site_id, is_indoor, ring, x, y,
        unnest(xs[:-2]) AS x1, unnest(ys[:-2]) AS y1, unnest(xs[2:]) AS x2, unnest(ys[2:]) AS y2
    FROM (SELECT event_id, longitude AS x, latitude AS y FROM events_silver)
    JOIN usable ON x BETWEEN list_min(xs) AND list_max(xs) AND y BETWEEN list_min(ys) AND list_max(ys)
), sides AS (
    SELECT event_id, cell_site_id, is_indoor, ring,
        count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS is_inside,
        bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
            AND x BETWEEN least(x1, x2) AND greatest(x1, x2) AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge
    FROM edges GROUP BY ALL
), contained AS (
    SELECT event_id, cell_site_id, is_indoor FROM sides GROUP BY ALL
    HAVING min(ring) = 1 AND bool_and(NOT on_edge AND is_inside = (ring = 1))
)
SELECT event_id, min(cell_site_id) FILTER (NOT is_indoor) AS coverage_site_id,
    min(cell_site_id) FILTER (is_indoor) AS indoor_site_id
FROM (SELECT event_id FROM events_silver) LEFT JOIN contained USING (event_id) GROUP BY event_id
