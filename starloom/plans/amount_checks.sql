-- amount checks
WITH t AS (SELECT DISTINCT * FROM shop_order_transactions), paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
)
SELECT 'overpaid_order' AS check_name, count(*) FILTER (WHERE amount_paid > order_amount_to_pay)::BIGINT AS failing_rows,
       CAST(COALESCE(sum(amount_paid) FILTER (WHERE amount_paid > order_amount_to_pay), 0) AS DECIMAL(28,2)) AS amount
FROM shop_orders
UNION ALL SELECT 'discount_negative', count(*) FILTER (WHERE original_net_sales < net_sales),
       CAST(COALESCE(sum(original_net_sales) FILTER (WHERE original_net_sales < net_sales), 0) AS DECIMAL(28,2)) FROM shop_orders
UNION ALL SELECT 'to_pay_above_sales', count(*) FILTER (WHERE order_amount_to_pay > net_sales),
       CAST(COALESCE(sum(order_amount_to_pay) FILTER (WHERE order_amount_to_pay > net_sales), 0) AS DECIMAL(28,2)) FROM shop_orders
UNION ALL SELECT 'negative_payment', count(*) FILTER (WHERE amount < 0),
       CAST(COALESCE(sum(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(28,2)) FROM t
UNION ALL SELECT 'payment_above_order', count(*) FILTER (WHERE p.amount > o.order_amount_to_pay),
       CAST(COALESCE(sum(p.amount) FILTER (WHERE p.amount > o.order_amount_to_pay), 0) AS DECIMAL(28,2))
       FROM paid p JOIN shop_orders o ON o.id = p.shop_order_id
