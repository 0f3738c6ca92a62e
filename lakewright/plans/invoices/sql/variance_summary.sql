-- uses: asset_variances
SELECT supplier_id, invoice_type, billing_period, count(*) AS contract_lines,
    sum(theoretical_cost::DECIMAL(18, 6))::DOUBLE AS total_theoretical,
    sum(actual_invoiced_cost::DECIMAL(18, 6))::DOUBLE AS total_actual,
    round((100 * favg(variance_pct))::DECIMAL(28, 9), 2)::VARCHAR::DOUBLE AS avg_variance_pct,
    count(*) FILTER (contract_action = 'RECALCULATE') AS recalculate_count
FROM asset_variances GROUP BY ALL
