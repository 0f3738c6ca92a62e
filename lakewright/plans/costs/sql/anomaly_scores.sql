WITH measured AS (
    SELECT line_id, cost, avg(cost) OVER peers AS mean_cost, stddev_samp(cost) OVER peers AS std_cost
    FROM (SELECT *, if(isfinite(cost_amount), cost_amount, NULL) AS cost FROM cost_feed)
    WINDOW peers AS (PARTITION BY asset_category, region)
)
SELECT line_id, mean_cost, std_cost, if(std_cost > 0, (cost - mean_cost) / std_cost, 0) AS z_score,
    abs(z_score) > 3 AS is_anomaly
FROM measured
