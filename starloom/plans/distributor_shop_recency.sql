-- distributor shop recency
SELECT distributor_shop_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*)::BIGINT AS orders, count(DISTINCT strftime(order_date, '%Y-%m'))::BIGINT AS active_months,
       CAST(COALESCE(sum(net_sales), 0) AS DECIMAL(28,2)) AS net_sales,
       date_diff('day', CAST(max(order_date) AS DATE), CAST((SELECT max(order_date) FROM shop_orders) AS DATE))::INTEGER AS days_since_last
FROM shop_orders GROUP BY distributor_shop_id
