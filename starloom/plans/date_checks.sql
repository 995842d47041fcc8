-- date checks
SELECT 'users' AS table_name, 'default_created' AS check_name,
       count(*) FILTER (WHERE created_date < TIMESTAMP '1901-01-01')::BIGINT AS failing_rows FROM users
UNION ALL SELECT 'users', 'login_before_created', count(*) FILTER (WHERE last_login < created_date) FROM users
UNION ALL SELECT 'shops', 'default_created', count(*) FILTER (WHERE created_date < TIMESTAMP '1901-01-01') FROM shops
UNION ALL SELECT 'shops', 'modified_before_created', count(*) FILTER (WHERE modified_date < created_date) FROM shops
UNION ALL SELECT 'shop_orders', 'delivered_before_ordered', count(*) FILTER (WHERE order_delivery_date < order_date) FROM shop_orders
UNION ALL SELECT 'shop_order_transactions', 'paid_before_ordered', count(*) FILTER (WHERE t.created_date < o.order_date)
          FROM shop_order_transactions t JOIN shop_orders o ON o.id = t.shop_order_id
UNION ALL SELECT 'dist_centers', 'default_created', count(*) FILTER (WHERE created_date < TIMESTAMP '1901-01-01') FROM dist_centers
UNION ALL SELECT 'distributor_shops', 'default_created', count(*) FILTER (WHERE created_date < TIMESTAMP '1901-01-01') FROM distributor_shops
