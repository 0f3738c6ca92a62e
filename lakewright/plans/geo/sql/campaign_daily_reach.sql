-- uses: campaign_matches, campaign_audiences
SELECT campaign_id, event_date, days.event_count, devices,
    count(*) FILTER (first_seen::DATE = event_date) AS new_devices,
    count(*) FILTER (first_seen::DATE <= event_date) AS cumulative_devices
FROM (
    SELECT campaign_id, event_ts::DATE AS event_date, count(*) AS event_count, count(DISTINCT device_id) AS devices
    FROM campaign_matches GROUP BY ALL
) AS days
JOIN campaign_audiences USING (campaign_id)
GROUP BY ALL
