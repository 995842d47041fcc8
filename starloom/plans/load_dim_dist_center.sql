-- load dim dist center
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
)
SELECT row_number() OVER (ORDER BY dist_center_id)::BIGINT AS dist_center_key, dist_center_id, dist_center_name,
       distributor_name, city, principal_name
FROM loaded_centres
