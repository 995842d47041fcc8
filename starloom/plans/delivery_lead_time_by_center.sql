-- delivery lead time by center
WITH l AS (
    SELECT dist_center_id, order_delivery_date,
           date_diff('microsecond', order_date, order_delivery_date) / 3600000000.0 AS lead
    FROM shop_orders
)
SELECT dist_center_id, count(order_delivery_date)::BIGINT AS delivered, avg(lead) AS avg_lead_hours,
       CAST(min(lead) AS DOUBLE) AS min_lead_hours, CAST(max(lead) AS DOUBLE) AS max_lead_hours,
       count(*) FILTER (WHERE lead < 0)::BIGINT AS negative_leads,
       count(*) FILTER (WHERE order_delivery_date IS NULL)::BIGINT AS undelivered
FROM l GROUP BY dist_center_id HAVING count(order_delivery_date) > 0
