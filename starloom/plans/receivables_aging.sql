-- what payments allot to each order of a distributor shop, oldest order first
WITH
paid AS (SELECT DISTINCT id, shop_order_id, amount, created_date FROM shop_order_transactions
    WHERE lower(rtrim(order_status, ' ')) = 'paid'),
p AS (SELECT o.distributor_shop_id AS shop, paid.id, created_date, coalesce(amount, 0) AS amount
    FROM paid JOIN shop_orders o ON o.id = paid.shop_order_id),
running AS (SELECT *, sum(amount) OVER (PARTITION BY shop ORDER BY created_date, id ROWS UNBOUNDED PRECEDING) AS total FROM p),
lasting AS (SELECT *, min(total) OVER (PARTITION BY shop ORDER BY created_date, id
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS least FROM running),
sums AS (SELECT shop, sum(amount) AS total FROM p GROUP BY shop),
dues AS (SELECT id, distributor_shop_id AS shop, order_date, order_amount_to_pay AS due,
        sum(order_amount_to_pay) OVER (PARTITION BY distributor_shop_id ORDER BY order_date, id ROWS UNBOUNDED PRECEDING) AS needed
    FROM shop_orders
    WHERE order_amount_to_pay > 0 AND coalesce(lower(trim(order_status, ' ')) <> 'cancelled', true)),
a AS (SELECT d.*, greatest(0, least(due, coalesce(total, 0) - (needed - due)))::DECIMAL(18, 2) AS allotted
    FROM dues d LEFT JOIN sums USING (shop))
SELECT id AS shop_order_id, shop AS distributor_shop_id, due AS amount_due, allotted,
       (due - allotted)::DECIMAL(18, 2) AS open_amount,
       CASE WHEN allotted = due THEN
           (SELECT min(l.created_date) FROM lasting l WHERE l.shop = a.shop AND l.least >= a.needed) END AS settled_at,
       CASE WHEN allotted < due THEN
           floor((epoch_us((SELECT max(order_date) FROM shop_orders)) - epoch_us(order_date)) / 86400000000)::INT END AS age_days
FROM a
