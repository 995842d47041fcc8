-- run 1: the tables as they stood at the start of 2024; run 2: as they are now
WITH
dc AS (
    SELECT 1 AS run, * FROM (
        SELECT id, dist_center_name, distributor_id, principal_id, created_date FROM (SELECT * FROM dist_centers_history
            WHERE replaced_date > TIMESTAMP '2024-01-01'
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY replaced_date, version_id) = 1)
        UNION ALL SELECT id, dist_center_name, distributor_id, principal_id, created_date FROM dist_centers
            WHERE id NOT IN (SELECT id FROM dist_centers_history WHERE replaced_date > TIMESTAMP '2024-01-01'))
    WHERE created_date < TIMESTAMP '2024-01-01'
    UNION ALL SELECT 2, id, dist_center_name, distributor_id, principal_id, created_date FROM dist_centers
),
d AS (
    SELECT 1 AS run, id, distributor_name, city FROM (SELECT * FROM distributors_history
        WHERE replaced_date > TIMESTAMP '2024-01-01'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY replaced_date, version_id) = 1)
    UNION ALL SELECT 1, id, distributor_name, city FROM distributors
        WHERE id NOT IN (SELECT id FROM distributors_history WHERE replaced_date > TIMESTAMP '2024-01-01')
    UNION ALL SELECT 2, id, distributor_name, city FROM distributors
),
u AS (
    SELECT 1 AS run, * EXCLUDE (version_id, replaced_date) FROM (SELECT * FROM users_history
        WHERE replaced_date > TIMESTAMP '2024-01-01'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY replaced_date, version_id) = 1)
    WHERE created_date < TIMESTAMP '2024-01-01'
    UNION ALL BY NAME SELECT 1 AS run, * FROM users WHERE created_date < TIMESTAMP '2024-01-01'
        AND id NOT IN (SELECT id FROM users_history WHERE replaced_date > TIMESTAMP '2024-01-01')
    UNION ALL BY NAME SELECT 2 AS run, * FROM users
),
s AS (
    SELECT 1 AS run, * EXCLUDE (version_id, replaced_date) FROM (SELECT * FROM shops_history
        WHERE replaced_date > TIMESTAMP '2024-01-01'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY replaced_date, version_id) = 1)
    WHERE created_date < TIMESTAMP '2024-01-01'
    UNION ALL BY NAME SELECT 1 AS run, * FROM shops WHERE created_date < TIMESTAMP '2024-01-01'
        AND id NOT IN (SELECT id FROM shops_history WHERE replaced_date > TIMESTAMP '2024-01-01')
    UNION ALL BY NAME SELECT 2 AS run, * FROM shops
),
ds AS (
    SELECT 1 AS run, * EXCLUDE (version_id, replaced_date) FROM (SELECT * FROM distributor_shops_history
        WHERE replaced_date > TIMESTAMP '2024-01-01'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY replaced_date, version_id) = 1)
    WHERE created_date < TIMESTAMP '2024-01-01'
    UNION ALL BY NAME SELECT 1 AS run, * FROM distributor_shops WHERE created_date < TIMESTAMP '2024-01-01'
        AND id NOT IN (SELECT id FROM distributor_shops_history WHERE replaced_date > TIMESTAMP '2024-01-01')
    UNION ALL BY NAME SELECT 2 AS run, * FROM distributor_shops
),
-- one long table of text values per run
centre AS (
    SELECT dc.run, dc.id, dc.dist_center_name, d.distributor_name, d.city, p.principal_name
    FROM dc JOIN d ON d.run = dc.run AND d.id = dc.distributor_id JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL AND NOT (d.distributor_name ILIKE '%tech%' OR d.distributor_name ILIKE '%fjjdhrefc%'
        OR d.distributor_name ILIKE '%test distributor%')
),
officer AS (
    SELECT run, id, first_name, last_name, user_name, national_id, strftime(created_date, '%Y%m%d') AS signup_date_key
    FROM u WHERE id IN (SELECT user_id FROM user_roles WHERE role_id = 4)
),
man AS (
    SELECT u.run, u.id, first_name, last_name, qr_code, dc.dist_center_name
    FROM u JOIN dc ON dc.run = u.run AND dc.id = u.dist_center_id
),
code AS (
    SELECT DISTINCT run, lower(rtrim(shop_code, ' ')) AS code FROM s
    WHERE shop_code IS NOT NULL AND (run, lower(rtrim(national_id, ' '))) IN
        (SELECT (run, lower(rtrim(national_id, ' '))) FROM u WHERE national_id IS NOT NULL)
),
shop AS (
    SELECT s.run, s.id, s.shop_code, s.shop_name, s.national_id, s.shop_category, r.first_name || ' ' || r.last_name AS rso_name,
           s.locality, s.area, CASE WHEN c.code IS NULL THEN 'No' ELSE 'Yes' END AS sign_up
    FROM s LEFT JOIN u r ON r.run = s.run AND r.id = s.rso_id
    LEFT JOIN code c ON c.run = s.run AND c.code = lower(rtrim(s.shop_code, ' '))
),
-- dimensions that distributor shops of the second run look up: first sight counts
seen_officer AS (SELECT * FROM officer QUALIFY row_number() OVER (PARTITION BY id ORDER BY run) = 1),
seen_centre AS (SELECT * FROM centre QUALIFY row_number() OVER (PARTITION BY id ORDER BY run) = 1),
dshop AS (
    SELECT ds.run, ds.id, ds.shop_code, ds.shop_name, o.first_name || ' ' || o.last_name AS rso_name, c.id AS centre
    FROM ds LEFT JOIN officer o ON o.run = ds.run AND o.id = ds.induction_rso_id
    LEFT JOIN centre c ON c.run = ds.run AND c.id = ds.dist_center_id
    UNION ALL
    SELECT 3, ds.id, ds.shop_code, ds.shop_name, o.first_name || ' ' || o.last_name, c.id
    FROM ds LEFT JOIN seen_officer o ON o.id = ds.induction_rso_id LEFT JOIN seen_centre c ON c.id = ds.dist_center_id
    WHERE ds.run = 2
),
long AS (
    SELECT 'dim_dist_center' AS dimension, run, id::VARCHAR AS id, unnest(['dist_center_name', 'distributor_name', 'city', 'principal_name']) AS name,
           unnest([dist_center_name, distributor_name, city, principal_name]) AS value FROM centre
    UNION ALL
    SELECT 'dim_user', run, id, unnest(['first_name', 'last_name', 'username', 'national_id', 'signup_date_key']),
           unnest([first_name, last_name, user_name, national_id, signup_date_key]) FROM officer
    UNION ALL
    SELECT 'dim_delivery_man', run, id, unnest(['first_name', 'last_name', 'qr_code', 'dist_center_name']),
           unnest([first_name, last_name, qr_code, dist_center_name]) FROM man
    UNION ALL
    SELECT 'dim_shop', run, id::VARCHAR, unnest(['shop_code', 'shop_name', 'national_id', 'shop_category', 'rso_name', 'locality', 'area', 'sign_up']),
           unnest([shop_code, shop_name, national_id, shop_category, rso_name, locality, area, sign_up]) FROM shop
    UNION ALL
    SELECT 'dim_distributor_shop', run, id::VARCHAR, unnest(['shop_code', 'shop_name', 'rso_name', 'dist_center_id']),
           unnest([shop_code, shop_name, rso_name, centre::VARCHAR]) FROM dshop
),
stored AS (
    SELECT * FROM long WHERE run = 1
    UNION ALL
    SELECT * FROM long WHERE run = CASE WHEN dimension = 'dim_distributor_shop' THEN 3 ELSE 2 END
        AND (dimension, id) NOT IN (SELECT (dimension, id) FROM long WHERE run = 1)
)
SELECT DISTINCT a.dimension, a.id AS natural_id, CASE WHEN b.id IS NULL THEN '*' ELSE a.name END AS column_name,
       CASE WHEN b.id IS NOT NULL THEN a.value END AS stored_value, b.value AS current_value
FROM stored a LEFT JOIN long b ON b.run = 2 AND b.dimension = a.dimension AND b.id = a.id AND b.name = a.name
WHERE b.id IS NULL OR a.value IS DISTINCT FROM b.value
