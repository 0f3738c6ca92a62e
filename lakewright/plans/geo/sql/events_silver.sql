-- uses: raw_events, point_cells
SELECT raw_events.* EXCLUDE (source_file, source_line, source_modified), cell_id, source_modified::DATE AS ingest_date
FROM raw_events JOIN point_cells USING (latitude, longitude)
WHERE resolution = 11 AND event_id IS NOT NULL AND device_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY source_modified DESC, source_file DESC, source_line DESC) = 1
