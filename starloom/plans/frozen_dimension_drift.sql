-- frozen dimension drift
WITH
s1 AS (SELECT * FROM shops WHERE created_date < TIMESTAMP '2024-01-01'),
u1 AS (SELECT * FROM users WHERE created_date < TIMESTAMP '2024-01-01'),
codes1 AS (SELECT DISTINCT lower(rtrim(s.shop_code)) AS code FROM s1 s
    WHERE s.shop_code IS NOT NULL
      AND EXISTS (SELECT 1 FROM u1 u WHERE lower(rtrim(u.national_id)) = lower(rtrim(s.national_id)))),
codes2 AS (SELECT DISTINCT lower(rtrim(s.shop_code)) AS code FROM shops s
    WHERE s.shop_code IS NOT NULL
      AND EXISTS (SELECT 1 FROM users u WHERE lower(rtrim(u.national_id)) = lower(rtrim(s.national_id)))),
stored AS (
    SELECT s.id AS shop_id, CASE WHEN c.code IS NULL THEN 'No' ELSE 'Yes' END AS sign_up,
           r.first_name || ' ' || r.last_name AS rso_name
    FROM s1 s LEFT JOIN u1 r ON r.id = s.rso_id LEFT JOIN codes1 c ON c.code = lower(rtrim(s.shop_code))
),
cur AS (
    SELECT s.id AS shop_id, CASE WHEN c.code IS NULL THEN 'No' ELSE 'Yes' END AS sign_up,
           r.first_name || ' ' || r.last_name AS rso_name
    FROM shops s LEFT JOIN users r ON r.id = s.rso_id LEFT JOIN codes2 c ON c.code = lower(rtrim(s.shop_code))
)
SELECT a.shop_id, a.sign_up AS stored_sign_up, b.sign_up AS current_sign_up,
       a.rso_name AS stored_rso_name, b.rso_name AS current_rso_name
FROM stored a JOIN cur b ON a.shop_id = b.shop_id
WHERE a.sign_up IS DISTINCT FROM b.sign_up OR a.rso_name IS DISTINCT FROM b.rso_name
