from pyspark.sql import functions as F
from starloom.plans import sales
from starloom.sources.tables import read_sources


def test_quantile_ranks_within_one_percent(spark, sf01):
    s = read_sources(spark, sf01)
    est = {r.dist_center_id: r for r in sales.approx_order_value_quantiles(s).collect()}
    values = {}
    for r in s["shop_orders"].filter(F.col("dist_center_id").isNotNull()).select("dist_center_id", "net_sales").collect():
        values.setdefault(r.dist_center_id, []).append(float(r.net_sales))
    for dc, vals in values.items():
        vals.sort()
        n = len(vals)
        assert est[dc].orders == n
        for q, v in ((0.5, est[dc].p50), (0.9, est[dc].p90), (0.99, est[dc].p99)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            tol = max(1, 0.01 * n)
            assert lo - tol <= q * n <= hi + tol
