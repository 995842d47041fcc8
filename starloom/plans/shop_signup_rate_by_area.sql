-- shop signup rate by area
WITH codes AS (
    SELECT DISTINCT lower(rtrim(s.shop_code)) AS code FROM shops s
    WHERE s.shop_code IS NOT NULL
      AND EXISTS (SELECT 1 FROM users u WHERE lower(rtrim(u.national_id)) = lower(rtrim(s.national_id)))
),
f AS (
    SELECT lower(trim(s.area)) AS area, c.code IS NOT NULL AS yes
    FROM shops s LEFT JOIN codes c ON c.code = lower(rtrim(s.shop_code))
)
SELECT area, count(*)::BIGINT AS shops, count(*) FILTER (WHERE yes)::BIGINT AS signed_up,
       count(*) FILTER (WHERE yes) / count(*) AS signup_rate
FROM f GROUP BY area
