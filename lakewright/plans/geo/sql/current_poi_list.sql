-- uses: poi_history
SELECT poi_id, poi_name, poi_category, poi_type, latitude, longitude, eff_from FROM poi_history WHERE crnt_flag
