-- order gap days
SELECT id AS shop_order_id, distributor_shop_id, order_date,
       row_number() OVER w::INTEGER AS order_seq,
       date_diff('microsecond', lag(order_date) OVER w, order_date) / 86400000000.0 AS gap_days
FROM shop_orders WINDOW w AS (PARTITION BY distributor_shop_id ORDER BY order_date, id)
