-- uses: routed_messages
SELECT topic, msg_partition, msg_offset, msg_value AS raw_payload, quarantine_reason, ingest_date
FROM routed_messages WHERE quarantine_reason IS NOT NULL
