-- uses: decoded_messages
WITH typed AS (
    SELECT msg_partition, msg_offset, msg_ts, decode(msg_key) AS message_key,
        record ->> 'transaction_id' AS transaction_id, record ->> 'account_id' AS account_id,
        record ->> 'customer_id' AS customer_id, try_cast((record -> 'amount')::VARCHAR AS DOUBLE) AS amount,
        record ->> 'currency' AS currency, record ->> 'transaction_type' AS transaction_type,
        record ->> 'merchant_id' AS merchant_id, record ->> 'status' AS status, record ->> 'channel' AS channel,
        make_timestamp(epoch_us(try_cast(regexp_replace(
            regexp_extract(record ->> 'event_ts', '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):.*'), '(T[0-9:.]+)$', '\1Z'
        ) AS TIMESTAMPTZ))) AS event_ts,
        record ->> 'region' AS region, payload, ingest_date
    FROM decoded_messages WHERE topic = 'events.transactions'
)
SELECT *, md5(to_json({
    transaction_id: transaction_id, account_id: account_id, amount: amount,
    event_ts: strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f')
})) AS row_hash
FROM typed WHERE transaction_id IS NOT NULL
