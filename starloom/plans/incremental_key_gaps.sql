-- incremental key gaps
WITH
dc1 AS (SELECT * FROM dist_centers WHERE created_date < TIMESTAMP '2024-01-01'),
s1 AS (SELECT * FROM shops WHERE created_date < TIMESTAMP '2024-01-01'),
ds1 AS (SELECT * FROM distributor_shops WHERE created_date < TIMESTAMP '2024-01-01'),
o1 AS (SELECT * FROM shop_orders WHERE order_date < TIMESTAMP '2024-01-01'),
c1 AS (SELECT dc.id AS dist_center_id FROM dc1 dc
    JOIN distributors d ON d.id = dc.distributor_id JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%' AND d.distributor_name NOT ILIKE '%Test Distributor%'),
c2 AS (SELECT dc.id AS dist_center_id FROM dist_centers dc
    JOIN distributors d ON d.id = dc.distributor_id JOIN principals p ON p.id = dc.principal_id
    WHERE d.distributor_name IS NOT NULL AND d.distributor_name NOT ILIKE '%Tech%'
      AND d.distributor_name NOT ILIKE '%fjjdhrefc%' AND d.distributor_name NOT ILIKE '%Test Distributor%'),
g AS (
    SELECT o.id AS shop_order_id, o.distributor_shop_id, o.dist_center_id, o.shop_id,
           NOT EXISTS (SELECT 1 FROM ds1 WHERE ds1.id = o.distributor_shop_id)
             AND EXISTS (SELECT 1 FROM distributor_shops d WHERE d.id = o.distributor_shop_id) AS gap_distributor_shop,
           NOT EXISTS (SELECT 1 FROM c1 WHERE c1.dist_center_id = o.dist_center_id)
             AND EXISTS (SELECT 1 FROM c2 WHERE c2.dist_center_id = o.dist_center_id) AS gap_dist_center,
           NOT EXISTS (SELECT 1 FROM s1 WHERE s1.id = o.shop_id)
             AND EXISTS (SELECT 1 FROM shops s WHERE s.id = o.shop_id) AS gap_shop
    FROM o1 o
)
SELECT * FROM g WHERE gap_distributor_shop OR gap_dist_center OR gap_shop
