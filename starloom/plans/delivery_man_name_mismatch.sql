-- delivery man name mismatch
WITH j AS (
    SELECT o.id AS shop_order_id, o.delivery_man_id, o.delivery_man_name, u.first_name || ' ' || u.last_name AS account_name
    FROM shop_orders o JOIN users u ON u.id = o.delivery_man_id
),
k AS (
    SELECT *, lower(regexp_replace(trim(delivery_man_name), ' +', ' ', 'g')) AS a,
              lower(regexp_replace(trim(account_name), ' +', ' ', 'g')) AS b
    FROM j
)
SELECT shop_order_id, delivery_man_id, delivery_man_name, account_name FROM k
WHERE (a IS NULL) <> (b IS NULL) OR (a IS NOT NULL AND b IS NOT NULL AND a <> b)
