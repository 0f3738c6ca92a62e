SELECT * FROM (VALUES
    ('events.orders', 'orders', 'SCD1', 'order_id', true),
    ('events.payments', 'payments', 'SCD2', 'payment_id', true),
    ('events.accounts', 'dim_accounts', 'SCD2', 'account_id', true),
    ('events.products', 'dim_products', 'SCD1', 'product_id', true),
    ('events.shipments', 'shipments', 'SCD3', 'shipment_id', true),
    ('events.loyalty', 'loyalty', 'SCD1', 'customer_id', false)
) AS routes(topic, target_table, scd_type, business_key_cols, is_active)
