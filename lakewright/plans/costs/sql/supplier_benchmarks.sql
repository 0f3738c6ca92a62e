-- uses: exact_costs
SELECT line_id, supplier_id, cost::VARCHAR::DOUBLE AS cost_amount, contract_type,
    expected::VARCHAR::DOUBLE AS benchmark_cost, excess::VARCHAR::DOUBLE AS cost_variance,
    hundredths / 100 AS cost_variance_pct, hundredths > 500 AS is_overspend
FROM exact_costs
