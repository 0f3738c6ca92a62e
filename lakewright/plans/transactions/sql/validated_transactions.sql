-- uses: landed_transactions
WITH standardised AS (
    SELECT * EXCLUDE (message_key, payload, ingest_date, row_hash) REPLACE (
        round(amount::VARCHAR::DECIMAL(28, 10), 2)::VARCHAR::DOUBLE AS amount,
        upper(trim(currency, ' ')) AS currency, upper(trim(transaction_type, ' ')) AS transaction_type,
        upper(trim(status, ' ')) AS status, upper(trim(channel, ' ')) AS channel
    )
    FROM landed_transactions
), judged AS (
    SELECT *, concat_ws('|',
        if(transaction_id IS NOT NULL, NULL, 'transaction_id_not_null'),
        if(account_id IS NOT NULL, NULL, 'account_id_not_null'),
        if(amount > 0, NULL, 'amount_positive'),
        if(currency IN ('USD', 'CAD', 'EUR', 'GBP'), NULL, 'valid_currency'),
        if(status IN ('PENDING', 'COMPLETED', 'FAILED', 'REVERSED'), NULL, 'valid_status'),
        if(event_ts IS NOT NULL, NULL, 'event_ts_not_null'),
        if(event_ts <= TIMESTAMP '2025-06-16', NULL, 'event_ts_not_future')
    ) AS failures
    FROM standardised
)
SELECT * EXCLUDE (failures), failures = '' AS is_valid, nullif(failures, '') AS failure_reason FROM judged
