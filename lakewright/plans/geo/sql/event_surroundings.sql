-- uses: events_silver, poi_reach
-- Every event twice: with the current POIs, and with those of its own time.
WITH counted AS (
    SELECT event_id, is_as_of, poi_category, count(poi_id) AS pois
    FROM (SELECT * FROM events_silver, (VALUES (false), (true)) AS views(is_as_of)) AS event
    LEFT JOIN poi_reach AS poi ON poi.cell_id = event.cell_id
        AND if(is_as_of, eff_from <= event_ts AND (crnt_flag OR event_ts < eff_to), crnt_flag)
    GROUP BY ALL
), described AS (
    SELECT event_id, is_as_of, sum(pois)::BIGINT AS nearby_poi_count,
        coalesce(list_sort(list(poi_category) FILTER (poi_category IS NOT NULL)), []) AS nearby_poi_categories,
        first(poi_category ORDER BY pois DESC, poi_category) FILTER (poi_category IS NOT NULL) AS primary_poi_category
    FROM counted GROUP BY ALL
)
SELECT *,
    CASE WHEN nearby_poi_count > 20 THEN 'urban' WHEN nearby_poi_count > 5 THEN 'suburban' ELSE 'rural' END AS area_type,
    list_filter([
        if('retail' IN nearby_poi_categories, 'retail_visitor', NULL),
        if('transit' IN nearby_poi_categories, 'transit_commuter', NULL),
        if(area_type != 'rural', area_type || '_dweller', NULL)
    ], lambda segment: segment IS NOT NULL) AS segments
FROM described JOIN events_silver USING (event_id)
