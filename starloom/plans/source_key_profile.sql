-- source key profile
SELECT 'principals' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM principals)))::BIGINT AS exact_repeats
FROM principals
UNION ALL
SELECT 'distributors' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributors)))::BIGINT AS exact_repeats
FROM distributors
UNION ALL
SELECT 'dist_centers' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dist_centers)))::BIGINT AS exact_repeats
FROM dist_centers
UNION ALL
SELECT 'users' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM users)))::BIGINT AS exact_repeats
FROM users
UNION ALL
SELECT 'user_roles' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE user_id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT user_id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE user_id IS NULL) - count(DISTINCT user_id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM user_roles)))::BIGINT AS exact_repeats
FROM user_roles
UNION ALL
SELECT 'shops' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shops)))::BIGINT AS exact_repeats
FROM shops
UNION ALL
SELECT 'distributor_shops' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM distributor_shops)))::BIGINT AS exact_repeats
FROM distributor_shops
UNION ALL
SELECT 'shop_orders' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)))::BIGINT AS exact_repeats
FROM shop_orders
UNION ALL
SELECT 'shop_order_transactions' AS table_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_ids,
       count(DISTINCT id)::BIGINT AS distinct_ids,
       (count(*) - count(*) FILTER (WHERE id IS NULL) - count(DISTINCT id))::BIGINT AS repeated_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_order_transactions)))::BIGINT AS exact_repeats
FROM shop_order_transactions
