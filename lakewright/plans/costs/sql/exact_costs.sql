-- Each line's amounts as decimals. The percentage is rounded by integer division.
WITH compared AS (
    SELECT line_id, supplier_id, contract_type, try_cast(cost_amount::VARCHAR AS DECIMAL(24, 12)) AS cost,
        try_cast(quantity::VARCHAR AS DECIMAL(19, 6))
            * try_cast(benchmark_rate_per_unit::VARCHAR AS DECIMAL(12, 6)) AS expected,
        cost - expected AS excess
    FROM cost_feed LEFT JOIN supplier_terms USING (supplier_id)
), scaled AS (
    SELECT *, replace(abs(excess)::VARCHAR, '.', '')::HUGEINT AS top, replace(expected::VARCHAR, '.', '')::HUGEINT AS bottom
    FROM compared
)
SELECT * EXCLUDE (top, bottom),
    if(expected > 0, sign(excess) * ((20000 * top + bottom) // (2 * bottom)), NULL)::BIGINT AS hundredths
FROM scaled
