-- national id links
WITH x AS (
    SELECT lower(rtrim(national_id)) AS nid, 1 AS u, 0 AS s, CAST(NULL AS VARCHAR) AS code FROM users
    UNION ALL
    SELECT lower(rtrim(national_id)), 0, 1, lower(rtrim(shop_code)) FROM shops
)
SELECT nid AS national_id, sum(u)::BIGINT AS users, sum(s)::BIGINT AS shops, count(DISTINCT code)::BIGINT AS shop_codes
FROM x WHERE nid IS NOT NULL GROUP BY nid HAVING count(*) > 1
