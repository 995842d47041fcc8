-- inactive distributor shops
WITH l AS (SELECT max(order_date) AS latest FROM shop_orders)
SELECT ds.id AS distributor_shop_id, ds.dist_center_id,
       (SELECT max(o.order_date) FROM shop_orders o WHERE o.distributor_shop_id = ds.id) AS last_order_date,
       (SELECT count(*) FROM shop_orders o WHERE o.distributor_shop_id = ds.id)::BIGINT AS lifetime_orders
FROM distributor_shops ds
WHERE NOT EXISTS (
    SELECT 1 FROM shop_orders o, l WHERE o.distributor_shop_id = ds.id AND o.order_date >= l.latest - INTERVAL 90 DAY
)
