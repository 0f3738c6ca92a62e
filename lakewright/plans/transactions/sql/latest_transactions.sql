-- uses: validated_transactions
SELECT * EXCLUDE (msg_partition, msg_offset, msg_ts, is_valid, failure_reason), event_ts::DATE AS event_date,
    md5(to_json({
        transaction_id: transaction_id, account_id: account_id, amount: amount, status: status,
        event_ts: strftime(event_ts, '%Y-%m-%d %H:%M:%S.%f')
    })) AS row_hash
FROM validated_transactions WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY event_ts DESC, msg_ts DESC, msg_partition DESC, msg_offset DESC
) = 1
