-- rso induction monthly
WITH x AS (
    SELECT rso_id, strftime(created_date, '%Y-%m') AS m, 1 AS s, 0 AS d FROM shops
    UNION ALL
    SELECT induction_rso_id, strftime(created_date, '%Y-%m'), 0, 1 FROM distributor_shops
)
SELECT rso_id, m AS induction_month, sum(s)::BIGINT AS shops, sum(d)::BIGINT AS distributor_shops,
       EXISTS (SELECT 1 FROM user_roles r WHERE r.user_id = x.rso_id AND r.role_id = 4) AS has_role
FROM x GROUP BY rso_id, m
