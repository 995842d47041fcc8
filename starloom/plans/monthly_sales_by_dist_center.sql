-- monthly sales by dist center
SELECT dist_center_id, strftime(order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS orders,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales, CAST(COALESCE(sum(amount_paid), 0) AS DECIMAL(28,2)) AS amount_paid,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'cancelled')::BIGINT AS cancelled_orders
FROM shop_orders GROUP BY 1, 2
