-- uses: validated_transactions, latest_transactions, daily_facts
WITH stale AS (
    SELECT amount FROM validated_transactions WHERE is_valid AND msg_ts < TIMESTAMP '2025-06-15'
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY event_ts DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC
    ) = 1
), facts AS (
    SELECT 'current' AS fact_state, coalesce(sum(total_amount::DECIMAL(18, 2)), 0) AS gold FROM daily_facts
    UNION ALL SELECT 'stale', coalesce(sum(amount::DECIMAL(18, 2)), 0) FROM stale
)
SELECT fact_state, silver::DOUBLE AS silver_total, gold::DOUBLE AS gold_total, abs(silver - gold)::DOUBLE AS difference,
    if(abs(silver - gold) < 0.01, 'PASS', 'FAIL') AS status
FROM facts, (SELECT coalesce(sum(amount::DECIMAL(18, 2)), 0) AS silver FROM latest_transactions)
