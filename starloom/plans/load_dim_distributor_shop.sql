-- load dim distributor shop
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
)
SELECT row_number() OVER (ORDER BY ds.id)::BIGINT AS distributor_shop_key, ds.id AS distributor_shop_id,
       dc.dist_center_key, ds.shop_code, ds.shop_name, sh.shop_key, u.first_name || ' ' || u.last_name AS rso_name
FROM distributor_shops ds
LEFT JOIN dim_shop sh ON sh.shop_id = ds.shop_id
LEFT JOIN dim_dist_center dc ON dc.dist_center_id = ds.dist_center_id
LEFT JOIN dim_user u ON u.id = ds.induction_rso_id
