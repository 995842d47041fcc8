-- sales rollup by hierarchy
WITH loaded_centres AS (
    SELECT dc.id AS dist_center_id, dc.dist_center_name, d.distributor_name, d.city, p.principal_name,
           dc.principal_id, dc.distributor_id
    FROM dist_centers dc
    JOIN distributors d ON d.id = dc.distributor_id
    JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL
      AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%'
      AND d.distributor_name NOT ILIKE '%Test Distributor%'
),
j AS (SELECT l.principal_id, l.distributor_id, l.dist_center_id, o.net_sales FROM shop_orders o JOIN loaded_centres l ON l.dist_center_id = o.dist_center_id)
SELECT CASE grouping(principal_id, distributor_id, dist_center_id) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END::INTEGER AS level,
       principal_id, distributor_id, dist_center_id, count(*)::BIGINT AS orders, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM j GROUP BY ROLLUP (principal_id, distributor_id, dist_center_id)
