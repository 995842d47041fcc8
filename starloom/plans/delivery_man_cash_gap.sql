-- Paid under each delivery man's code against recorded on the orders he delivered, per month
WITH men AS (
    SELECT u.id, lower(rtrim(u.qr_code)) AS code FROM users u JOIN dist_centers dc ON dc.id = u.dist_center_id
),
paid AS (
    SELECT DISTINCT id, amount, created_date, lower(rtrim(delivery_qr_code)) AS code
    FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
p AS (
    SELECT m.id, strftime(paid.created_date, '%Y-%m') AS month, count(*) AS n, sum(amount) AS total
    FROM men m JOIN paid ON paid.code = m.code GROUP BY ALL
),
o AS (
    SELECT m.id, strftime(order_delivery_date, '%Y-%m') AS month, count(*) AS n, sum(amount_paid) AS total
    FROM men m JOIN shop_orders ON delivery_man_id = m.id WHERE order_delivery_date IS NOT NULL GROUP BY ALL
),
shared AS (SELECT a.id FROM men a JOIN men b ON a.code = b.code AND a.id <> b.id)
SELECT id AS delivery_man_id, month, COALESCE(p.n, 0)::BIGINT AS payments,
       COALESCE(p.total, 0)::DECIMAL(28, 2) AS collected, COALESCE(o.n, 0)::BIGINT AS orders,
       COALESCE(o.total, 0)::DECIMAL(28, 2) AS recorded,
       (COALESCE(p.total, 0) - COALESCE(o.total, 0))::DECIMAL(28, 2) AS cash_gap,
       id IN (SELECT id FROM shared) AS shared_code
FROM p FULL JOIN o USING (id, month)
