-- load dim shop
WITH codes AS (
    SELECT DISTINCT lower(rtrim(s.shop_code)) AS code FROM shops s
    WHERE s.shop_code IS NOT NULL
      AND EXISTS (SELECT 1 FROM users u WHERE lower(rtrim(u.national_id)) = lower(rtrim(s.national_id)))
)
SELECT row_number() OVER (ORDER BY s.id)::BIGINT AS shop_key, s.id AS shop_id, s.shop_code, s.shop_name,
       s.national_id, s.shop_category, 0::INTEGER AS sector_number, r.first_name || ' ' || r.last_name AS rso_name,
       s.created_date AS induction_date, s.modified_date, s.locality, s.area,
       CASE WHEN c.code IS NULL THEN 'No' ELSE 'Yes' END AS sign_up, s.lat, s.lon
FROM shops s
LEFT JOIN users r ON r.id = s.rso_id
LEFT JOIN codes c ON c.code = lower(rtrim(s.shop_code))
