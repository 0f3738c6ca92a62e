-- uses: current_poi_list
SELECT poi_category, poi_count, ((20000 * poi_count + total) // (2 * total))::DOUBLE / 100 AS pct
FROM (SELECT poi_category, count(*) AS poi_count, sum(count(*)) OVER () AS total FROM current_poi_list GROUP BY 1)
