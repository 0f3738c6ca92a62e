-- uses: routed_messages
SELECT concat_ws(':', topic, msg_partition, msg_offset) AS msg_id, topic, msg_partition, msg_offset, msg_ts,
    target_table, scd_type, business_key, operation, payload, md5(payload) AS row_hash, false AS processed_flag
FROM routed_messages WHERE is_active AND quarantine_reason IS NULL
