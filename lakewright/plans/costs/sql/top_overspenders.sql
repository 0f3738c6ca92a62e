-- uses: attributed_costs, exact_costs
SELECT supplier_id, asset_category, count(*) AS invoice_count, sum(cost)::DOUBLE AS total_billed,
    sum(expected)::DOUBLE AS total_benchmark, sum(excess)::DOUBLE AS total_variance,
    ((2 * sum(hundredths) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_overspend_pct
FROM attributed_costs JOIN exact_costs USING (line_id, supplier_id) WHERE is_overspend
GROUP BY supplier_id, asset_category
ORDER BY sum(excess) DESC, supplier_id, asset_category LIMIT 20
