-- Each message once, with its payload as text and, if that is one JSON object, as a record.
SELECT *, msg_ts::DATE AS ingest_date,
    if(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), payload, NULL)::JSON AS record
FROM (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(msg_ts)) AS msg_ts), try(decode(msg_value)) AS payload
    FROM topic_messages
)
