-- heavy hitter qr codes
WITH p AS (
    SELECT lower(rtrim(delivery_qr_code)) AS qr_code FROM shop_order_transactions
    WHERE lower(rtrim(order_status)) = 'paid' AND delivery_qr_code IS NOT NULL
),
c AS (SELECT qr_code, count(*) AS n FROM p GROUP BY 1),
t AS (SELECT count(*) AS total FROM p)
SELECT qr_code, CAST(n AS DOUBLE) AS rows_estimate, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE n >= 0.01 * total
