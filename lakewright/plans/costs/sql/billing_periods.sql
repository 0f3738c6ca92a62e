SELECT line_id, billing_period, billing_month, year(billing_month)::INTEGER AS billing_year,
    quarter(billing_month)::INTEGER AS billing_qtr
FROM (
    SELECT *, (CASE
        WHEN regexp_matches(billing_period, '^0000|[/-]0000$') THEN NULL
        WHEN regexp_full_match(billing_period, '\d{4}-\d\d') THEN try_strptime(billing_period, '%Y-%m')
        WHEN regexp_full_match(billing_period, '\d\d/\d{4}') THEN try_strptime(billing_period, '%m/%Y')
        WHEN regexp_full_match(billing_period, '\d{6}') THEN try_strptime(billing_period, '%Y%m')
        WHEN regexp_full_match(billing_period, '[A-Za-z]{3}-\d{4}') THEN try_strptime(billing_period, '%b-%Y')
    END)::DATE AS billing_month
    FROM cost_feed
)
