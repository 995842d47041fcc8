-- duplicate invoice numbers
SELECT invoice_number, count(*)::BIGINT AS orders, min(id) AS first_order_id, max(id) AS last_order_id,
       CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
FROM shop_orders GROUP BY invoice_number HAVING count(*) >= 2
