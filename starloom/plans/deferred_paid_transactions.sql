-- deferred paid transactions
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
codes AS (
    SELECT DISTINCT lower(rtrim(u.qr_code)) AS code FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id
    WHERE u.qr_code IS NOT NULL
),
r AS (
    SELECT p.id AS shop_transaction_id, p.shop_order_id, p.delivery_qr_code,
           CASE WHEN NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = p.shop_order_id) THEN 'order_missing'
                WHEN p.delivery_qr_code IS NULL THEN 'no_qr_code'
                WHEN NOT EXISTS (SELECT 1 FROM codes c WHERE c.code = lower(rtrim(p.delivery_qr_code))) THEN 'qr_unmatched'
           END AS reason
    FROM paid p
)
SELECT * FROM r WHERE reason IS NOT NULL
