-- warehouse reconciliation
WITH loaded_centres AS (
    SELECT dc.id AS dist_center_id, dc.dist_center_name, d.distributor_name, d.city, p.principal_name,
           dc.principal_id, dc.distributor_id
    FROM dist_centers dc
    JOIN distributors d ON d.id = dc.distributor_id
    JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL
      AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%'
      AND d.distributor_name NOT ILIKE '%Test Distributor%'
),
dim_dist_center AS (
    SELECT row_number() OVER (ORDER BY dist_center_id)::BIGINT AS dist_center_key, dist_center_id
    FROM loaded_centres
),
dim_shop AS (SELECT row_number() OVER (ORDER BY id)::BIGINT AS shop_key, id AS shop_id FROM shops),
dim_user AS (
    SELECT u.* FROM users u
    WHERE EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = u.id AND r.role_id = 4)
),
dim_distributor_shop AS (
    SELECT row_number() OVER (ORDER BY id)::BIGINT AS distributor_shop_key, id AS distributor_shop_id
    FROM distributor_shops
),
fact_shop_order AS (SELECT row_number() OVER (ORDER BY id)::BIGINT AS shop_order_key, id AS shop_order_id FROM shop_orders),
delivery_men AS (
    SELECT u.first_name, u.last_name, u.qr_code FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id
),
fact_shop_transaction AS (
    SELECT DISTINCT tr.id AS shop_transaction_id, tr.transaction_id, tr.payment_type, tr.amount AS amount_paid,
           tr.order_status AS transaction_status, tr.created_date AS payment_date, tr.mfi_type, tr.till_id,
           tr.sender_contact_no, tr.delivery_qr_code, dm.first_name || ' ' || dm.last_name AS deliveryman_name,
           'Paid' AS modified_or_actual_status, 0::INTEGER AS wallet_tr_id, fo.shop_order_key
    FROM shop_order_transactions tr
    JOIN fact_shop_order fo ON fo.shop_order_id = tr.shop_order_id
    JOIN delivery_men dm ON lower(rtrim(dm.qr_code)) = lower(rtrim(tr.delivery_qr_code))
    WHERE lower(rtrim(tr.order_status)) = 'paid'
),
delivery_men_all AS (SELECT u.id FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id),
w AS (
    SELECT 'dim_dist_center' AS table_name, 'dist_centers' AS source_table, (SELECT count(DISTINCT id) FROM dist_centers) AS source_rows,
           (SELECT count(*) FROM loaded_centres) AS loaded_rows, (SELECT count(DISTINCT dist_center_id) FROM loaded_centres) AS loaded_ids
    UNION ALL SELECT 'dim_user', 'users', (SELECT count(DISTINCT id) FROM users), (SELECT count(*) FROM dim_user), (SELECT count(DISTINCT id) FROM dim_user)
    UNION ALL SELECT 'dim_delivery_man', 'users', (SELECT count(DISTINCT id) FROM users), (SELECT count(*) FROM delivery_men_all), (SELECT count(DISTINCT id) FROM delivery_men_all)
    UNION ALL SELECT 'dim_shop', 'shops', (SELECT count(DISTINCT id) FROM shops), (SELECT count(*) FROM shops), (SELECT count(DISTINCT id) FROM shops)
    UNION ALL SELECT 'dim_distributor_shop', 'distributor_shops', (SELECT count(DISTINCT id) FROM distributor_shops), (SELECT count(*) FROM distributor_shops), (SELECT count(DISTINCT id) FROM distributor_shops)
    UNION ALL SELECT 'fact_shop_order', 'shop_orders', (SELECT count(DISTINCT id) FROM shop_orders), (SELECT count(*) FROM shop_orders), (SELECT count(DISTINCT id) FROM shop_orders)
    UNION ALL SELECT 'fact_shop_transaction', 'shop_order_transactions', (SELECT count(DISTINCT id) FROM shop_order_transactions),
           (SELECT count(*) FROM fact_shop_transaction), (SELECT count(DISTINCT shop_transaction_id) FROM fact_shop_transaction)
)
SELECT table_name, source_table, source_rows::BIGINT AS source_rows, loaded_rows::BIGINT AS loaded_rows,
       loaded_ids::BIGINT AS loaded_ids, (source_rows - loaded_ids)::BIGINT AS left_out
FROM w
