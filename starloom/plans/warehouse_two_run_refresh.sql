-- warehouse two run refresh
WITH
dc1 AS (SELECT * FROM dist_centers WHERE created_date < TIMESTAMP '2024-01-01'),
u1 AS (SELECT * FROM users WHERE created_date < TIMESTAMP '2024-01-01'),
s1 AS (SELECT * FROM shops WHERE created_date < TIMESTAMP '2024-01-01'),
ds1 AS (SELECT * FROM distributor_shops WHERE created_date < TIMESTAMP '2024-01-01'),
o1 AS (SELECT * FROM shop_orders WHERE order_date < TIMESTAMP '2024-01-01'),
t1 AS (SELECT * FROM shop_order_transactions WHERE created_date < TIMESTAMP '2024-01-01'),
c1 AS (SELECT dc.id AS dist_center_id FROM dc1 dc
    JOIN distributors d ON d.id = dc.distributor_id JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%' AND d.distributor_name NOT ILIKE '%Test Distributor%'),
c2 AS (SELECT dc.id AS dist_center_id FROM dist_centers dc
    JOIN distributors d ON d.id = dc.distributor_id JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%' AND d.distributor_name NOT ILIKE '%Test Distributor%'),
r1 AS (SELECT u.id FROM u1 u WHERE EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = u.id AND r.role_id = 4)),
r2 AS (SELECT u.id FROM users u WHERE EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = u.id AND r.role_id = 4)),
m1 AS (SELECT u.id FROM u1 u JOIN dc1 c ON c.id = u.dist_center_id),
m2 AS (SELECT u.id FROM users u JOIN dist_centers c ON c.id = u.dist_center_id),
f1 AS (SELECT DISTINCT t.id, t.transaction_id, t.payment_type, t.amount, t.order_status, t.created_date, t.mfi_type,
           t.till_id, t.sender_contact_no, t.delivery_qr_code, u.first_name || ' ' || u.last_name AS nm, t.shop_order_id
    FROM t1 t
    JOIN o1 o ON o.id = t.shop_order_id
    JOIN (SELECT u.* FROM u1 u JOIN dc1 c ON c.id = u.dist_center_id) u
      ON lower(rtrim(u.qr_code)) = lower(rtrim(t.delivery_qr_code))
    WHERE lower(rtrim(t.order_status)) = 'paid'),
f2 AS (SELECT DISTINCT t.id, t.transaction_id, t.payment_type, t.amount, t.order_status, t.created_date, t.mfi_type,
           t.till_id, t.sender_contact_no, t.delivery_qr_code, u.first_name || ' ' || u.last_name AS nm, t.shop_order_id
    FROM shop_order_transactions t
    JOIN shop_orders o ON o.id = t.shop_order_id
    JOIN (SELECT u.* FROM users u JOIN dist_centers c ON c.id = u.dist_center_id) u
      ON lower(rtrim(u.qr_code)) = lower(rtrim(t.delivery_qr_code))
    WHERE lower(rtrim(t.order_status)) = 'paid')
SELECT 1::INTEGER AS run, 1::INTEGER AS step, 'dim_dist_center' AS table_name, (SELECT count(*) FROM c1)::BIGINT AS rows_written
UNION ALL SELECT 1, 2, 'dim_user', (SELECT count(*) FROM r1)
UNION ALL SELECT 1, 3, 'dim_delivery_man', (SELECT count(*) FROM m1)
UNION ALL SELECT 1, 4, 'dim_shop', (SELECT count(*) FROM s1)
UNION ALL SELECT 1, 5, 'dim_distributor_shop', (SELECT count(*) FROM ds1)
UNION ALL SELECT 1, 6, 'dim_distributor_shop', 0
UNION ALL SELECT 1, 7, 'fact_shop_order', (SELECT count(*) FROM o1)
UNION ALL SELECT 1, 8, 'fact_shop_transaction', (SELECT count(*) FROM f1)
UNION ALL SELECT 2, 1, 'dim_dist_center', (SELECT count(*) FROM c2 WHERE dist_center_id NOT IN (SELECT dist_center_id FROM c1))
UNION ALL SELECT 2, 2, 'dim_user', (SELECT count(*) FROM r2 WHERE id NOT IN (SELECT id FROM r1))
UNION ALL SELECT 2, 3, 'dim_delivery_man', (SELECT count(*) FROM m2 WHERE id NOT IN (SELECT id FROM m1))
UNION ALL SELECT 2, 4, 'dim_shop', (SELECT count(*) FROM shops WHERE id NOT IN (SELECT id FROM s1))
UNION ALL SELECT 2, 5, 'dim_distributor_shop', (SELECT count(*) FROM distributor_shops WHERE id NOT IN (SELECT id FROM ds1))
UNION ALL SELECT 2, 6, 'dim_distributor_shop', (
    SELECT count(*) FROM ds1
    WHERE ds1.shop_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM s1 WHERE s1.id = ds1.shop_id)
      AND EXISTS (SELECT 1 FROM shops s WHERE s.id = ds1.shop_id)
)
UNION ALL SELECT 2, 7, 'fact_shop_order', (SELECT count(*) FROM shop_orders WHERE id NOT IN (SELECT id FROM o1))
UNION ALL SELECT 2, 8, 'fact_shop_transaction', (SELECT count(*) FROM f2 WHERE id NOT IN (SELECT id FROM f1))
