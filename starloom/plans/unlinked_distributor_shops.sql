-- unlinked distributor shops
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
r AS (
    SELECT ds.id AS distributor_shop_id, ds.shop_id, ds.dist_center_id,
           CASE WHEN ds.shop_id IS NULL THEN 'no_shop_id'
                WHEN NOT EXISTS (SELECT 1 FROM shops s WHERE s.id = ds.shop_id) THEN 'unknown_shop' END AS shop_reason,
           CASE WHEN ds.dist_center_id IS NULL THEN 'no_center_id'
                WHEN NOT EXISTS (SELECT 1 FROM dist_centers c WHERE c.id = ds.dist_center_id) THEN 'unknown_center'
                WHEN NOT EXISTS (SELECT 1 FROM loaded_centres l WHERE l.dist_center_id = ds.dist_center_id) THEN 'excluded_center'
           END AS center_reason
    FROM distributor_shops ds
)
SELECT * FROM r WHERE shop_reason IS NOT NULL OR center_reason IS NOT NULL
