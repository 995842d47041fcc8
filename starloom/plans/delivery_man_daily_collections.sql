-- delivery man daily collections
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
)
SELECT lower(rtrim(delivery_qr_code)) AS qr_code, CAST(created_date AS DATE) AS payment_day, count(*)::BIGINT AS payments,
       CAST(COALESCE(sum(amount), 0) AS DECIMAL(28,2)) AS amount,
       CAST(COALESCE(sum(amount) FILTER (WHERE lower(trim(payment_type)) = 'cash'), 0) AS DECIMAL(28,2)) AS cash_amount
FROM paid WHERE delivery_qr_code IS NOT NULL GROUP BY 1, 2
