-- uses: latest_transactions, account_history
SELECT transaction_id, txn.account_id, event_ts, amount, account_type, account.status AS account_status,
    account.region AS account_region, eff_from AS version_from
FROM latest_transactions AS txn
LEFT JOIN account_history AS account
    ON account.account_id = txn.account_id AND eff_from <= event_ts AND event_ts < coalesce(eff_to, 'infinity')
