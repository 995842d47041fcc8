-- excluded distributor report
WITH per_centre AS (
    SELECT dc.id, dc.distributor_id, count(o.id) AS orders, sum(o.net_sales) AS sales
    FROM dist_centers dc LEFT JOIN shop_orders o ON o.dist_center_id = dc.id
    GROUP BY dc.id, dc.distributor_id
)
SELECT d.id AS distributor_id, d.distributor_name,
       CASE WHEN d.distributor_name IS NULL THEN 'no_name'
            WHEN d.distributor_name ILIKE '%Tech%' THEN 'Tech'
            WHEN d.distributor_name ILIKE '%fjjdhrefc%' THEN 'fjjdhrefc'
            ELSE 'Test Distributor' END AS reason,
       count(pc.id)::BIGINT AS centres, COALESCE(sum(pc.orders), 0)::BIGINT AS orders,
       CAST(COALESCE(sum(pc.sales), 0) AS DECIMAL(28,2)) AS net_sales
FROM distributors d LEFT JOIN per_centre pc ON pc.distributor_id = d.id
WHERE d.distributor_name IS NULL OR d.distributor_name ILIKE '%Tech%' OR d.distributor_name ILIKE '%fjjdhrefc%'
   OR d.distributor_name ILIKE '%Test Distributor%'
GROUP BY d.id, d.distributor_name
