-- uses: decoded_messages, standard_routes
SELECT *, record ->> business_key_cols AS business_key,
    map {'I': 'INSERT', 'INSERT': 'INSERT', 'U': 'UPDATE', 'UPDATE': 'UPDATE', 'D': 'DELETE', 'DELETE': 'DELETE'}[
        upper(trim(coalesce(record ->> 'op_type', 'I'), ' '))
    ] AS operation,
    CASE
        WHEN topic = 'events.transactions' THEN if((record ->> 'transaction_id') IS NULL, 'json_parse_failed', NULL)
        WHEN is_active IS NOT TRUE THEN 'unroutable'
        WHEN record IS NULL THEN 'json_parse_failed'
        WHEN business_key IS NULL THEN 'missing_key'
        WHEN operation IS NULL THEN 'unknown_operation'
    END AS quarantine_reason
FROM decoded_messages LEFT JOIN standard_routes USING (topic)
