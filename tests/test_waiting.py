"""Joint streams of orders and payments, nearest shops and payer summaries."""

import datetime as dt
import math
import random
from pathlib import Path

from pyspark.sql import functions as F

import starloom.streaming
from starloom.plans import payers
from starloom.plans.nearest import nearest_place
from starloom.plans.warehouse import load_dim_delivery_man
from starloom.sources.tables import read_sources

DAY = dt.datetime(2024, 1, 1)


def _metres(a, b):
    (p, x), (q, y) = (map(math.radians, c) for c in (a, b))
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin((y - x) / 2) ** 2
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(1, h))))


def test_nearest_places_across_the_date_line_poles_and_oceans(spark):
    rng = random.Random(2)
    near = [(30 + rng.random() / 5, 70 + rng.random() / 5) for _ in range(60)]
    places = near[:30] + [(0.0, 179.9999), (89.9999, 10.0), (-45.0, -120.0), near[40]]
    targets = dict(enumerate([*near[30:], near[40], (0.0, -179.9999), (89.9999, -170.0)]))
    frame = spark.createDataFrame([(i, *p) for i, p in targets.items()], "id bigint, lat double, lon double")
    got = nearest_place(spark.createDataFrame(places, "lat double, lon double"), frame).collect()
    want = {p: min((_metres(p, t), i) for i, t in targets.items()) for p in places}
    assert {(r.lat, r.lon): tuple(r.nearest) for r in got} == want
    assert nearest_place(frame.select("lat", "lon"), frame.limit(0)).count() == 0
    assert nearest_place(frame.select("lat", "lon").limit(0), frame).count() == 0


def test_payer_summaries_merge_over_days_and_runs(spark, sf01, tmp_root):
    s = read_sources(spark, sf01)
    payments, path = s["shop_order_transactions"], f"{tmp_root}/daily"
    for part in (payments.filter("id % 2 = 0"), payments.filter("id % 2 = 1"), payments.limit(100)):
        payers.append_daily_payers(part, s["shop_orders"], path)
    paid = payments.filter("lower(rtrim(order_status)) = 'paid'").join(
        s["shop_orders"].select(F.col("id").alias("shop_order_id"), "distributor_shop_id"), "shop_order_id"
    )
    want = {}
    for r in paid.select("distributor_shop_id", F.to_date("created_date").cast("string").alias("day")).distinct().collect():
        for period in (r.day, r.day[:7], r.day[:4]):
            want.setdefault(period, set()).add(r.distributor_shop_id)
    got = {r.period: r.paying_shops for r in payers.paying_shops_by_calendar(spark, path).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[p] / len(shops) - 1) < 0.05 for p, shops in want.items())
