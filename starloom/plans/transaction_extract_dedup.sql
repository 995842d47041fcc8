-- transaction extract dedup
SELECT DISTINCT * FROM shop_order_transactions
