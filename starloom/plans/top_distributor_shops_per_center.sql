-- top distributor shops per center
WITH pairs AS (
    SELECT dist_center_id, distributor_shop_id, count(*)::BIGINT AS orders, CAST(sum(net_sales) AS DECIMAL(28,2)) AS net_sales
    FROM shop_orders WHERE dist_center_id IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY dist_center_id ORDER BY net_sales DESC NULLS LAST, distributor_shop_id ASC NULLS LAST)::INTEGER AS rank
    FROM pairs
)
SELECT dist_center_id, rank, distributor_shop_id, orders, net_sales FROM r WHERE rank <= 10
