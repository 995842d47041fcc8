-- principal share of sales
WITH y AS (
    SELECT p.id AS principal_id, p.principal_name, year(o.order_date)::INTEGER AS order_year,
           CAST(sum(o.net_sales) AS DECIMAL(28,2)) AS net_sales
    FROM shop_orders o JOIN dist_centers dc ON dc.id = o.dist_center_id JOIN principals p ON p.id = dc.principal_id
    GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN sum(net_sales) OVER (PARTITION BY order_year) <> 0
               THEN CAST(net_sales AS DOUBLE) / CAST(sum(net_sales) OVER (PARTITION BY order_year) AS DOUBLE) END AS share
FROM y
