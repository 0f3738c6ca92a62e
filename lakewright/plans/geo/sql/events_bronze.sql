-- uses: raw_events
SELECT *, source_modified::DATE AS ingest_date,
    md5(concat_ws('||', event_id, device_id, cell_site_id, event_ts::VARCHAR)) AS row_hash
FROM raw_events
