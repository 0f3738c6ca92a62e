SELECT * REPLACE (
    make_timestamp(epoch_us(event_ts)) AS event_ts,
    make_timestamp(epoch_us(source_modified)) AS source_modified
)
FROM network_events
