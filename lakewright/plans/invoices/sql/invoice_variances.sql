-- uses: supplier_invoices
WITH totals AS (
    SELECT file_path, supplier_id, billing_period, total_amount, count(asset_id) AS asset_count,
        sum(try_cast(theoretical_monthly_cost::VARCHAR AS DECIMAL(18, 6))) AS expected
    FROM supplier_invoices LEFT JOIN asset_register USING (supplier_id, billing_period) GROUP BY ALL
)
SELECT * EXCLUDE (expected, excess), expected::DOUBLE AS theoretical_total,
    excess::DOUBLE / nullif(expected, 0)::DOUBLE AS variance_pct,
    CASE
        WHEN variance_pct IS NULL THEN NULL
        WHEN sign(expected) * excess * 20 > abs(expected) THEN 'RECALCULATE'
        WHEN sign(expected) * excess * 20 < -abs(expected) THEN 'UNDERBILLED'
        ELSE 'WITHIN_TOLERANCE'
    END AS contract_action
FROM (SELECT *, total_amount::VARCHAR::DECIMAL(18, 6) - expected AS excess FROM totals)
