-- uses: bronze_orders
WITH checked AS (
    SELECT source_file, line_no, order_id, [
        if(order_id IS NULL, 'order_id_required', NULL),
        if(NOT regexp_full_match(order_id, 'SO[0-9]{10}'), 'order_id_pattern', NULL),
        if(amount NOT BETWEEN 0 AND 1000000, 'amount_range', NULL),
        if(customer_id IS NOT NULL AND trim(customer_id, ' ') NOT IN (
            SELECT master_id FROM order_masters WHERE master_kind = 'customer'), 'customer_exists', NULL),
        if(product_id IS NOT NULL AND trim(product_id, ' ') NOT IN (
            SELECT master_id FROM order_masters WHERE master_kind = 'product'), 'product_exists', NULL),
        if(order_id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY source_file, order_id),
            'order_id_duplicate', NULL)
    ] AS outcomes
    FROM bronze_orders
)
SELECT * FROM (SELECT source_file, line_no, unnest(outcomes) AS rule_name, order_id FROM checked)
WHERE rule_name IS NOT NULL
