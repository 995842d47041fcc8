WITH last AS (SELECT max(order_date) AS latest FROM shop_orders),
judged AS (
    SELECT s.id, s.rso_id, s.created_date,
           s.created_date + INTERVAL 180 DAY <= latest AS due,
           EXISTS (
               SELECT 1 FROM shop_orders o
               WHERE o.shop_id = s.id
                 AND o.order_date BETWEEN s.created_date + INTERVAL 90 DAY AND s.created_date + INTERVAL 180 DAY
           ) AS ordered
    FROM shops s, last
    WHERE s.rso_id IS NOT NULL
)
SELECT j.rso_id,
       year(j.created_date) || '-Q' || quarter(j.created_date) AS induction_quarter,
       any_value(u.first_name || ' ' || u.last_name) AS rso_name,
       count(*) AS inducted_shops,
       count(*) FILTER (due) AS judged_shops,
       count(*) FILTER (due AND ordered) AS retained_shops,
       count(*) FILTER (due AND ordered) / nullif(count(*) FILTER (due), 0) AS retention
FROM judged j LEFT JOIN users u ON u.id = j.rso_id
GROUP BY 1, 2
