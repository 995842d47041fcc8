-- orphan order references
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
f AS (
    SELECT o.id AS shop_order_id,
           NOT EXISTS (SELECT 1 FROM distributor_shops d WHERE d.id = o.distributor_shop_id) AS no_distributor_shop,
           NOT EXISTS (SELECT 1 FROM loaded_centres l WHERE l.dist_center_id = o.dist_center_id) AS no_dist_center,
           EXISTS (SELECT 1 FROM dist_centers c WHERE c.id = o.dist_center_id)
             AND NOT EXISTS (SELECT 1 FROM loaded_centres l WHERE l.dist_center_id = o.dist_center_id) AS excluded_center,
           NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = o.shop_id) AS no_shop
    FROM shop_orders o
)
SELECT * FROM f WHERE no_distributor_shop OR no_dist_center OR excluded_center OR no_shop
