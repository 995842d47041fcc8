-- the centre dimension at every instant at which a centre or a distributor changed
WITH
instants AS (
    SELECT TIMESTAMP '0001-01-01' AS t
    UNION SELECT replaced_date FROM dist_centers_history
    UNION SELECT replaced_date FROM distributors_history
),
c AS (
    SELECT t, r.* FROM instants, (SELECT id, version_id, dist_center_name, distributor_id, principal_id, replaced_date
        FROM dist_centers_history
        UNION ALL SELECT id, NULL, dist_center_name, distributor_id, principal_id, NULL FROM dist_centers) r
    WHERE replaced_date IS NULL OR replaced_date > t
    QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY replaced_date NULLS LAST, version_id) = 1
),
d AS (
    SELECT t, r.* FROM instants, (SELECT id, version_id, distributor_name, city, replaced_date FROM distributors_history
        UNION ALL SELECT id, NULL, distributor_name, city, NULL FROM distributors) r
    WHERE replaced_date IS NULL OR replaced_date > t
    QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY replaced_date NULLS LAST, version_id) = 1
),
numbered AS (SELECT t, row_number() OVER (ORDER BY t) AS n, lead(t) OVER (ORDER BY t) AS until FROM instants),
states AS (
    SELECT i.t, i.n, i.until, c.id, c.dist_center_name, d.distributor_name, d.city, p.principal_name
    FROM numbered i JOIN c ON c.t = i.t JOIN d ON d.t = i.t AND d.id = c.distributor_id JOIN principals p ON p.id = c.principal_id
    WHERE d.distributor_name IS NOT NULL AND NOT (d.distributor_name ILIKE '%tech%' OR d.distributor_name ILIKE '%fjjdhrefc%'
        OR d.distributor_name ILIKE '%test distributor%')
),
flagged AS (
    SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(dist_center_name) OVER w IS NOT DISTINCT FROM dist_center_name
        AND lag(distributor_name) OVER w IS NOT DISTINCT FROM distributor_name AND lag(city) OVER w IS NOT DISTINCT FROM city
        AND lag(principal_name) OVER w IS NOT DISTINCT FROM principal_name THEN 0 ELSE 1 END AS begins
    FROM states WINDOW w AS (PARTITION BY id ORDER BY n)
),
versions AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY n) AS version FROM flagged),
v AS (
    SELECT id, version::INT AS version, nullif(min(t), TIMESTAMP '0001-01-01') AS valid_from,
           CASE WHEN bool_or(until IS NULL) THEN NULL ELSE max(until) END AS valid_to,
           any_value(dist_center_name) AS dist_center_name, any_value(distributor_name) AS distributor_name,
           any_value(city) AS city, any_value(principal_name) AS principal_name
    FROM versions GROUP BY id, version
)
SELECT v.id AS dist_center_id, version, valid_from, valid_to, v.dist_center_name, distributor_name, city, principal_name,
       count(o.id) AS orders, coalesce(sum(o.net_sales), 0)::DECIMAL(28, 2) AS net_sales
FROM v LEFT JOIN shop_orders o ON o.dist_center_id = v.id AND (valid_from IS NULL OR o.order_date >= valid_from)
    AND (valid_to IS NULL OR o.order_date < valid_to)
GROUP BY ALL
