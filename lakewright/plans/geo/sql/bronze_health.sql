-- uses: raw_events
SELECT count(*) AS total_rows, count(*) - count(event_id) AS null_event_ids,
    count(*) - count(DISTINCT [event_id]) AS duplicate_rows, max(source_modified) AS latest_ingest_ts
FROM raw_events
