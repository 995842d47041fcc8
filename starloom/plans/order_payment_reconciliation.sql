-- order payment reconciliation
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
),
agg AS (SELECT shop_order_id, count(*) AS n, sum(amount) AS s FROM paid GROUP BY shop_order_id),
r AS (
    SELECT o.id AS shop_order_id, o.order_amount_to_pay, o.amount_paid AS order_amount_paid,
           COALESCE(a.n, 0)::BIGINT AS paid_transactions,
           CAST(COALESCE(a.s, 0) AS DECIMAL(28,2)) AS transactions_paid,
           CAST(o.order_amount_to_pay - COALESCE(a.s, 0) AS DECIMAL(28,2)) AS outstanding
    FROM shop_orders o LEFT JOIN agg a ON a.shop_order_id = o.id
)
SELECT *, CASE WHEN outstanding = 0 THEN 'settled' WHEN outstanding > 0 THEN 'short' WHEN outstanding < 0 THEN 'over' END AS state
FROM r
