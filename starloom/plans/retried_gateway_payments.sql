-- retried gateway payments
WITH t AS (SELECT DISTINCT * FROM shop_order_transactions)
SELECT transaction_id, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE lower(rtrim(order_status)) = 'paid')::BIGINT AS paid_attempts,
       CAST(COALESCE(sum(amount) FILTER (WHERE lower(rtrim(order_status)) = 'paid'), 0) AS DECIMAL(28,2)) AS paid_amount,
       count(DISTINCT shop_order_id)::BIGINT AS orders
FROM t GROUP BY transaction_id HAVING count(*) >= 2
