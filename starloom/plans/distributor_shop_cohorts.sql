-- distributor shop cohorts
WITH m AS (SELECT DISTINCT distributor_shop_id, date_trunc('month', order_date) AS mon FROM shop_orders),
c AS (SELECT distributor_shop_id, min(mon) AS cohort FROM m GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
a AS (
    SELECT c.cohort, ((year(m.mon) - year(c.cohort)) * 12 + month(m.mon) - month(c.cohort))::INTEGER AS month_offset,
           count(*) AS active_shops
    FROM m JOIN c USING (distributor_shop_id) GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.month_offset, s.cohort_size::BIGINT AS cohort_size,
       a.active_shops::BIGINT AS active_shops, a.active_shops / s.cohort_size AS retention
FROM a JOIN sizes s USING (cohort)
