-- dist center staffing
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
per_code AS (SELECT lower(rtrim(delivery_qr_code)) AS code, count(*) AS n FROM paid WHERE delivery_qr_code IS NOT NULL GROUP BY 1),
centre_codes AS (SELECT DISTINCT dist_center_id, lower(rtrim(qr_code)) AS code FROM users WHERE qr_code IS NOT NULL),
paid_per_centre AS (
    SELECT cc.dist_center_id, sum(pc.n) AS n FROM centre_codes cc JOIN per_code pc ON pc.code = cc.code GROUP BY 1
)
SELECT dc.id AS dist_center_id, dc.dist_center_name,
       (SELECT count(*) FROM users u WHERE u.dist_center_id = dc.id)::BIGINT AS delivery_men,
       (SELECT count(*) FROM users u WHERE u.dist_center_id = dc.id AND u.qr_code IS NULL)::BIGINT AS without_qr,
       COALESCE(ppc.n, 0)::BIGINT AS paid_payments
FROM dist_centers dc LEFT JOIN paid_per_centre ppc ON ppc.dist_center_id = dc.id
