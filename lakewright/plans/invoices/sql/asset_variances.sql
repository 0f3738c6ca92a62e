-- uses: supplier_invoices
WITH pairs AS (
    SELECT *, try_cast(theoretical_monthly_cost::VARCHAR AS DECIMAL(18, 6)) AS expected,
        total_amount::VARCHAR::DECIMAL(18, 6) - expected AS excess
    FROM supplier_invoices JOIN asset_register USING (supplier_id, billing_period)
)
SELECT file_path, asset_id, supplier_id, billing_period, invoice_number, invoice_type, asset_type, region,
    expected::DOUBLE AS theoretical_cost, total_amount AS actual_invoiced_cost, excess::DOUBLE AS cost_variance,
    excess::DOUBLE / nullif(expected, 0)::DOUBLE AS variance_pct,
    CASE
        WHEN variance_pct IS NULL THEN NULL
        WHEN sign(expected) * excess * 20 > abs(expected) THEN 'RECALCULATE'
        WHEN sign(expected) * excess * 20 < -abs(expected) THEN 'UNDERBILLED'
        ELSE 'WITHIN_TOLERANCE'
    END AS contract_action
FROM pairs
