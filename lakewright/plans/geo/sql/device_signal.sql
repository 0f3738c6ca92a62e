-- uses: event_segments, events_silver
SELECT device_id, cell_id, ingest_date, mapped_site_id, primary_poi_category, area_type, count(*) AS event_count,
    avg(signal_strength) FILTER (isfinite(signal_strength)) AS avg_signal
FROM event_segments JOIN (SELECT event_id, signal_strength FROM events_silver) USING (event_id)
WHERE ingest_date >= DATE '2025-06-08'
GROUP BY ALL
