-- uses: poi_history
SELECT * EXCLUDE (eff_to, crnt_flag) FROM poi_history WHERE eff_from = (SELECT max(load_date) FROM poi_staging)
