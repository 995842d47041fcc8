-- sender contact reuse
WITH paid AS (
    SELECT DISTINCT * FROM shop_order_transactions WHERE lower(rtrim(order_status)) = 'paid'
)
SELECT p.sender_contact_no, count(DISTINCT o.distributor_shop_id)::BIGINT AS distributor_shops,
       count(DISTINCT p.id)::BIGINT AS payments, CAST(sum(p.amount) AS DECIMAL(28,2)) AS amount
FROM paid p JOIN shop_orders o ON o.id = p.shop_order_id
WHERE p.sender_contact_no IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT o.distributor_shop_id) >= 2
