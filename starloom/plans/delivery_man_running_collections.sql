-- delivery man running collections
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
)
SELECT id AS shop_transaction_id, lower(rtrim(delivery_qr_code)) AS qr_code, created_date AS payment_date,
       row_number() OVER w::BIGINT AS seq,
       CAST(sum(COALESCE(amount, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_amount
FROM paid WHERE delivery_qr_code IS NOT NULL
WINDOW w AS (PARTITION BY lower(rtrim(delivery_qr_code)) ORDER BY created_date, id)
