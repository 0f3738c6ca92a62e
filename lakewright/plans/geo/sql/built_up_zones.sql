-- uses: poi_reach, ring_steps
WITH RECURSIVE cells AS (
    SELECT cell_id, q, r, count(*) AS nearby_poi_count FROM poi_reach WHERE crnt_flag GROUP BY ALL HAVING count(*) > 5
), links AS (
    SELECT one.cell_id AS one, other.cell_id AS other
    FROM (SELECT cell_id, q + dq AS q, r + dr AS r FROM cells, ring_steps) AS one JOIN cells AS other USING (q, r)
), reachable(cell_id, member) AS (
    SELECT one, other FROM links
    UNION SELECT cell_id, other FROM reachable JOIN links ON one = member
)
SELECT cell_id, nearby_poi_count, min(member) AS zone_id, count(*) AS zone_cells
FROM cells JOIN reachable USING (cell_id) GROUP BY ALL
