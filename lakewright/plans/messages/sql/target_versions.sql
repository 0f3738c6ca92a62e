-- uses: multiplexed_changes
WITH counted AS (
    SELECT *, if(operation = 'DELETE', ['deleted'], list_sort([
        name || '=' || coalesce(try_cast((payload -> name)::VARCHAR AS DOUBLE)::VARCHAR, (payload -> name)::VARCHAR)
        FOR name IN json_keys(payload) IF name != 'op_type' AND (payload ->> name) IS NOT NULL
    ])) AS state
    FROM multiplexed_changes WHERE scd_type IN ('SCD1', 'SCD2')
    QUALIFY row_number() OVER (
        PARTITION BY target_table, business_key, msg_ts ORDER BY msg_partition DESC, msg_offset DESC
    ) = 1
), changes AS (
    SELECT * FROM counted
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY target_table, business_key ORDER BY msg_ts)
)
SELECT target_table, business_key, msg_id, payload, msg_ts AS eff_from,
    lead(msg_ts) OVER (PARTITION BY target_table, business_key ORDER BY msg_ts) AS eff_to, eff_to IS NULL AS crnt_flag
FROM changes
QUALIFY operation != 'DELETE' AND (scd_type = 'SCD2' OR eff_to IS NULL)
