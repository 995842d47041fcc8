-- outstanding receivables
WITH o AS (
    SELECT distributor_shop_id, order_date, order_amount_to_pay - COALESCE(amount_paid, 0) AS owed
    FROM shop_orders WHERE lower(trim(order_status)) IS DISTINCT FROM 'cancelled'
)
SELECT distributor_shop_id, count(*) FILTER (WHERE owed > 0)::BIGINT AS open_orders,
       CAST(sum(owed) AS DECIMAL(28,2)) AS owed, min(order_date) FILTER (WHERE owed > 0) AS oldest_open_order
FROM o GROUP BY 1 HAVING sum(owed) > 0
