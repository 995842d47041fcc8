-- Paid payments credited to the one user who held the QR code when they were paid
WITH paid AS (
    SELECT DISTINCT id, amount, created_date, shop_order_id, lower(rtrim(delivery_qr_code)) AS code
    FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
carriers AS (
    SELECT DISTINCT id, lower(rtrim(qr_code)) AS code FROM users
    UNION SELECT DISTINCT id, lower(rtrim(qr_code)) FROM users_history
),
-- for every payment and everybody who ever had its code: the version then in force
at_payment AS (
    SELECT p.id AS payment, c.id AS man, p.code,
           (SELECT {'code': lower(rtrim(h.qr_code)), 'centre': h.dist_center_id} FROM users_history h
            WHERE h.id = c.id AND h.replaced_date > p.created_date ORDER BY h.replaced_date, h.version_id LIMIT 1) AS past,
           (SELECT {'code': lower(rtrim(u.qr_code)), 'centre': u.dist_center_id} FROM users u WHERE u.id = c.id) AS now
    FROM paid p JOIN carriers c ON c.code = p.code
),
holders AS (
    SELECT payment, man FROM at_payment
    WHERE COALESCE(past, now).code = code AND COALESCE(past, now).centre IN (SELECT id FROM dist_centers)
),
per_payment AS (SELECT payment, count(*) AS n, min(man) AS man FROM holders GROUP BY payment)
SELECT p.id AS shop_transaction_id, p.amount, COALESCE(h.n, 0)::BIGINT AS holders,
       CASE WHEN h.n = 1 THEN h.man
            WHEN h.n > 1 AND EXISTS (SELECT 1 FROM holders x WHERE x.payment = p.id AND x.man = o.delivery_man_id)
            THEN o.delivery_man_id END AS delivery_man_id
FROM paid p LEFT JOIN per_payment h ON h.payment = p.id LEFT JOIN shop_orders o ON o.id = p.shop_order_id
