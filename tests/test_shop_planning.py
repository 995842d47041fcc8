"""Sectors, reorder forecasts and masked copies."""

import datetime as dt
import hashlib
import hmac
import random

import pytest

from starloom.plans import jobs
from starloom.plans.forecast import reorder_forecast
from starloom.plans.masking import PERSONAL_COLUMNS, masked_columns, publish_masked
from starloom.plans.refresh import refresh
from starloom.plans.sectors import assign_shop_sectors
from starloom.sources.tables import read_source, read_sources
from starloom.sources.warehouse import Warehouse


def _divided(places, largest):
    """Sectors in order, by plain recursion over (id, lat, lon)."""
    if len(places) <= largest:
        return [places] if places else []
    lat, lon = [p[1] for p in places], [p[2] for p in places]
    axis = 1 if max(lat) - min(lat) >= max(lon) - min(lon) else 2
    places = sorted(places, key=lambda p: (p[axis], p[0]))
    middle = (len(places) + 1) // 2
    return _divided(places[:middle], largest) + _divided(places[middle:], largest)


@pytest.mark.parametrize("rows_in_task", [40, 100_000])
def test_sectors_equal_plain_recursion(spark, rows_in_task):
    rng = random.Random(5)
    # few different coordinates, so that many shops tie or share a point
    rows = [(i, rng.randint(-9, 9) / 4, rng.choice([rng.randint(-9, 9) / 4, 0.5])) for i in range(1, 300)]
    odd = [(900, None, 1.0), (901, float("nan"), 1.0), (902, 0.0, 0.0), (903, 91.0, 1.0)]
    usable = [r for r in rows if (r[1], r[2]) != (0, 0)]
    want = {p[0]: n for n, sector in enumerate(_divided(usable, 7), 1) for p in sector}
    shops = spark.createDataFrame(rows + odd, "id bigint, lat double, lon double")
    got = {r.shop_id: r.sector_number for r in assign_shop_sectors(shops, 7, rows_in_task).collect()}
    assert got == {r[0]: want.get(r[0], 0) for r in rows + odd}


def test_no_shops_no_sectors(spark):
    shops = spark.createDataFrame([], "id bigint, lat double, lon double")
    assert assign_shop_sectors(shops).count() == 0


def test_forecast_beats_the_overall_share(spark, sf01):
    orders = read_source(spark, sf01, "shop_orders")
    rows = orders.select("distributor_shop_id", "order_date").collect()
    now = max(r.order_date for r in rows) - dt.timedelta(days=90)
    came = {r.distributor_shop_id for r in rows if r.order_date >= now}
    known = {r.distributor_shop_id for r in rows if r.order_date < now}
    got = {r.distributor_shop_id: r.probability for r in reorder_forecast(orders).collect()}
    assert set(got) == known and all(0 <= p <= 1 for p in got.values())
    share = len(came & known) / len(known)
    error = sum((p - (s in came)) ** 2 for s, p in got.items()) / len(got)
    assert error <= 0.8 * share * (1 - share)


def test_forecast_without_history(spark):
    schema = "distributor_shop_id bigint, order_date timestamp_ntz"
    assert reorder_forecast(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 4, 30))]
    assert [tuple(r) for r in reorder_forecast(spark.createDataFrame(rows, schema)).collect()] == [(1, 0.5)]


def test_masked_copy_keeps_all_but_personal_values(spark, tmp_root, sf001):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    refresh(read_sources(spark, sf001), wh)
    secret = b"made up for this test"
    copy = Warehouse(spark, f"{tmp_root}/copy")
    publish_masked(wh, copy, secret)

    def masked(column, value):
        return value if value is None else hmac.new(secret, value.encode(), hashlib.sha256).hexdigest()

    counts = {}
    for table in wh.schemas:
        hidden = PERSONAL_COLUMNS.get(table, ())
        rows = wh.read(table).collect()
        want = [tuple(masked(c, r[c]) if c in hidden else r[c] for c in r.__fields__) for r in rows]
        assert sorted(map(tuple, copy.read(table).collect()), key=str) == sorted(want, key=str)
        for c in hidden:
            filled = [r[c] for r in rows if r[c] is not None]
            counts[table, c] = (len(filled), len(set(filled)))
    assert {(r.table_name, r.column_name): (r.filled_values, r.distinct_values) for r in masked_columns(copy).collect()} == counts
    before = copy.read("dim_user").select("username").distinct().collect()
    publish_masked(wh, copy, secret)
    assert sorted(copy.read("dim_user").select("username").distinct().collect()) == sorted(before)


def test_every_shop_has_one_sector(spark, sf01):
    got = jobs.assign_shop_sectors(spark, sf01).groupBy("sector_number").count().collect()
    sizes = {r.sector_number: r["count"] for r in got}
    unplaced = sizes.pop(0)
    assert set(sizes) == set(range(1, len(sizes) + 1)) and max(sizes.values()) <= 100
    assert unplaced + sum(sizes.values()) == read_source(spark, sf01, "shops").count()
