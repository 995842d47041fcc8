-- payment type mix monthly
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
a AS (
    SELECT strftime(created_date, '%Y-%m') AS payment_month, lower(trim(payment_type)) AS payment_type,
           count(*)::BIGINT AS payments, CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS amount
    FROM paid GROUP BY 1, 2
)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY payment_month) <> 0
               THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY payment_month) AS DOUBLE) END AS share
FROM a
