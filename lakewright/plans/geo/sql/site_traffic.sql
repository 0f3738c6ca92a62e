-- uses: raw_events
SELECT cell_site_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS event_count,
    count(DISTINCT device_id) AS device_count
FROM (SELECT DISTINCT event_id, device_id, cell_site_id, event_ts FROM raw_events)
WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY ALL
