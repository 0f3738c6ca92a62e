-- uses: latest_transactions
SELECT account_id, event_date, transaction_type, currency, status, count(*) AS transaction_count,
    sum(amount::DECIMAL(18, 2))::DOUBLE AS total_amount, avg(amount) AS avg_amount, max(amount) AS max_amount,
    min(amount) AS min_amount, count(DISTINCT merchant_id) AS unique_merchants, max(event_ts) AS latest_event_ts
FROM latest_transactions GROUP BY ALL
