-- fact order enriched view
SELECT o.id AS shop_order_id, o.order_date, o.order_status, o.net_sales, o.order_amount_to_pay, o.amount_paid,
       ds.shop_name AS distributor_shop_name, dc.dist_center_name, d.distributor_name, p.principal_name,
       s.shop_name, s.shop_code
FROM shop_orders o
LEFT JOIN distributor_shops ds ON ds.id = o.distributor_shop_id
LEFT JOIN dist_centers dc ON dc.id = o.dist_center_id
LEFT JOIN distributors d ON d.id = dc.distributor_id
LEFT JOIN principals p ON p.id = dc.principal_id
LEFT JOIN shops s ON s.id = o.shop_id
