-- uses: routed_messages
WITH judged AS (
    SELECT *, CASE
        WHEN topic != 'events.loyalty' THEN quarantine_reason
        WHEN record IS NULL THEN 'json_parse_failed'
        WHEN business_key IS NULL THEN 'missing_key'
        WHEN operation IS NULL THEN 'unknown_operation'
    END AS new_reason
    FROM routed_messages WHERE quarantine_reason IS NOT NULL
), counted AS (
    SELECT *, if(operation = 'DELETE', ['deleted'], list_sort([
        name || '=' || coalesce(try_cast((record -> name)::VARCHAR AS DOUBLE)::VARCHAR, (record -> name)::VARCHAR)
        FOR name IN json_keys(record) IF name != 'op_type' AND (record ->> name) IS NOT NULL
    ])) AS state
    FROM judged WHERE new_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY business_key, msg_ts ORDER BY msg_partition DESC, msg_offset DESC) = 1
), changes AS (
    SELECT * FROM counted QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY business_key ORDER BY msg_ts)
), opened AS (
    SELECT topic, msg_partition, msg_offset, operation != 'DELETE' AS is_open FROM changes
    QUALIFY row_number() OVER (PARTITION BY business_key ORDER BY msg_ts DESC) = 1
)
SELECT topic, msg_partition, msg_offset, quarantine_reason AS old_reason, new_reason,
    if(new_reason IS NULL, target_table, NULL) AS target_table, if(new_reason IS NULL, business_key, NULL) AS business_key,
    if(new_reason IS NULL, operation, NULL) AS operation, coalesce(is_open, false) AS is_current
FROM judged LEFT JOIN opened USING (topic, msg_partition, msg_offset)
