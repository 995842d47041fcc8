-- shared qr codes
WITH men AS (
    SELECT lower(rtrim(u.qr_code)) AS code, u.first_name || ' ' || u.last_name AS nm
    FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id WHERE u.qr_code IS NOT NULL
),
g AS (
    SELECT code, count(*)::BIGINT AS holders,
           (count(DISTINCT nm) + max(CASE WHEN nm IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_names
    FROM men GROUP BY code HAVING count(*) >= 2
),
p AS (
    SELECT lower(rtrim(delivery_qr_code)) AS code, count(DISTINCT id) AS n FROM shop_order_transactions
    WHERE lower(rtrim(order_status)) = 'paid' AND delivery_qr_code IS NOT NULL GROUP BY 1
)
SELECT g.code AS qr_code, g.holders, g.distinct_names, COALESCE(p.n, 0)::BIGINT AS paid_payments
FROM g LEFT JOIN p ON p.code = g.code
