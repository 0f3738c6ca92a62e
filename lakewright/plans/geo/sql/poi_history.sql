WITH listings AS (
    SELECT * EXCLUDE (load_date), load_date::TIMESTAMP AS eff_from,
        row(poi_name, poi_category, latitude, longitude, poi_type) AS state
    FROM poi_staging WHERE poi_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY poi_id, load_date
        ORDER BY poi_name DESC NULLS LAST, poi_category DESC NULLS LAST, latitude DESC NULLS LAST,
            longitude DESC NULLS LAST, poi_type DESC NULLS LAST
    ) = 1
), changes AS (
    SELECT * FROM listings QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY poi_id ORDER BY eff_from)
)
SELECT * EXCLUDE (state), lead(eff_from) OVER (PARTITION BY poi_id ORDER BY eff_from) AS eff_to,
    eff_to IS NULL AS crnt_flag
FROM changes
