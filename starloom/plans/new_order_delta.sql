-- new order delta
SELECT o.id AS shop_order_id, o.order_date, o.distributor_shop_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM shop_orders h WHERE h.order_date < TIMESTAMP '2024-01-01' AND h.id = o.id)
