WITH checked AS (
    SELECT *, list_filter([
        if(event_id IS NULL, 'event_id', NULL), if(device_id IS NULL, 'device_id', NULL),
        if(latitude IS NULL, 'latitude', NULL), if(longitude IS NULL, 'longitude', NULL),
        if(event_ts IS NULL, 'event_ts', NULL)
    ], lambda name: name IS NOT NULL) AS missing_columns
    FROM network_events
)
SELECT source_file, source_line, event_id, len(missing_columns) = 0 AS accepted, missing_columns,
    if(accepted, 11, NULL) AS cell_resolution, if(accepted, DATE '2025-06-15', NULL) AS ingest_date
FROM checked
