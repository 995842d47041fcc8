-- order status monthly
WITH a AS (
    SELECT lower(trim(order_status)) AS status, strftime(order_date, '%Y-%m') AS order_month, count(*)::BIGINT AS orders,
           CAST(COALESCE(sum(net_sales), 0) AS DECIMAL(28,2)) AS net_sales
    FROM shop_orders GROUP BY 1, 2
)
SELECT *, orders / sum(orders) OVER (PARTITION BY order_month) AS share_of_month FROM a
