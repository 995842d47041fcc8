-- late arriving parents
SELECT strftime(o.order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE ds.created_date > o.order_date)::BIGINT AS shop_created_later,
       count(*) FILTER (WHERE ds.id IS NULL)::BIGINT AS shop_unknown,
       count(*) FILTER (WHERE u.created_date > o.order_date)::BIGINT AS man_created_later,
       count(*) FILTER (WHERE o.delivery_man_id IS NOT NULL AND u.id IS NULL)::BIGINT AS man_unknown
FROM shop_orders o
LEFT JOIN distributor_shops ds ON ds.id = o.distributor_shop_id
LEFT JOIN users u ON u.id = o.delivery_man_id
GROUP BY 1
