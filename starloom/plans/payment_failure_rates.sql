-- payment failure rates
WITH t AS (SELECT DISTINCT * FROM shop_order_transactions)
SELECT strftime(created_date, '%Y-%m') AS attempt_month, mfi_type, count(*)::BIGINT AS attempts,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'paid')::BIGINT AS paid,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE lower(trim(order_status)) = 'failed') / count(*) AS failure_rate
FROM t GROUP BY 1, 2
