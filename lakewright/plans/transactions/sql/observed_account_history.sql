-- uses: validated_transactions
WITH observations AS (
    SELECT account_id, customer_id, region, channel, event_ts AS eff_from, [customer_id, region, channel] AS state
    FROM validated_transactions WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY account_id, event_ts::DATE ORDER BY event_ts DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), changes AS (
    SELECT * FROM observations QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY eff_from)
)
SELECT * EXCLUDE (state), lead(eff_from) OVER (PARTITION BY account_id ORDER BY eff_from) AS eff_to,
    eff_to IS NULL AS crnt_flag
FROM changes
