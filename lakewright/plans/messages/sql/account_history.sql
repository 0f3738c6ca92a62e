-- uses: target_versions
SELECT business_key AS account_id, payload ->> 'customer_id' AS customer_id, payload ->> 'region' AS region,
    payload ->> 'account_type' AS account_type, payload ->> 'status' AS status, eff_from, eff_to, crnt_flag
FROM target_versions WHERE target_table = 'dim_accounts'
