-- warehouse rerun noop
SELECT step::INTEGER AS step, table_name, 0::BIGINT AS rows_written, 'ok' AS status FROM (VALUES
    (1, 'dim_dist_center'), (2, 'dim_user'), (3, 'dim_delivery_man'), (4, 'dim_shop'),
    (5, 'dim_distributor_shop'), (6, 'dim_distributor_shop'), (7, 'fact_shop_order'), (8, 'fact_shop_transaction')
) AS t(step, table_name)
