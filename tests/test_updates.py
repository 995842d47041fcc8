"""Updates of stored rows, versioned centres and name matching on small tables."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starloom.plans import updates, versions
from starloom.plans.links import suggest_shop_links
from starloom.plans.updates import refresh_stored_dimensions, refresh_stored_orders
from starloom.plans.warehouse import load_fact_shop_order
from starloom.sources.schemas import HISTORY_SCHEMAS
from starloom.sources.tables import as_of
from starloom.sources.warehouse import Warehouse
from tests.conftest import make_sources

JAN, FEB, MAR = (dt.datetime(2024, m, 1) for m in (1, 2, 3))


def _orders(statuses):
    return [
        {"id": i, "distributor_shop_id": 1, "order_date": JAN, "invoice_number": "i", "net_sales": 1,
         "original_net_sales": 1, "order_amount_to_pay": 1, "order_status": s}
        for i, s in statuses.items()
    ]


def test_update_rewrites_only_files_with_changed_rows(spark, warehouse):
    for ids in ((1, 2), (3, 4), (5, 6)):  # one file each
        load_fact_shop_order(make_sources(spark, shop_orders=_orders({i: "Pending" for i in ids})), warehouse)
    before = warehouse.read("fact_shop_order").select("shop_order_id", "shop_order_key", F.col("_metadata.file_name").alias("f")).collect()
    now = make_sources(spark, shop_orders=_orders({1: "Pending", 2: "Pending", 3: "Paid", 4: "Pending", 6: None, 9: "Paid"}))
    changed = refresh_stored_orders(now, warehouse)
    assert sorted((r.shop_order_id, r.order_status) for r in changed.collect()) == [(3, "Paid"), (6, None)]
    after = warehouse.read("fact_shop_order").select("shop_order_id", "shop_order_key", F.col("_metadata.file_name").alias("f")).collect()
    assert sorted((r.shop_order_id, r.shop_order_key) for r in after) == sorted((r.shop_order_id, r.shop_order_key) for r in before)
    moved = {r.shop_order_id for r in after} - {a.shop_order_id for a in after for b in before if (a.shop_order_id, a.f) == (b.shop_order_id, b.f)}
    assert moved == {3, 4, 5, 6}
    assert refresh_stored_orders(now, Warehouse(spark, warehouse.root)).count() == 0
    # new orders still arrive, and a later update finds rows wherever they lie
    load_fact_shop_order(make_sources(spark, shop_orders=_orders({7: "Pending"})), warehouse)
    assert refresh_stored_orders(make_sources(spark, shop_orders=_orders({3: "Lost", 7: "Paid"})), warehouse).count() == 2
    got = {r.shop_order_id: r.order_status for r in Warehouse(spark, warehouse.root).read("fact_shop_order").collect()}
    assert got == {1: "Pending", 2: "Pending", 3: "Lost", 4: "Pending", 5: "Pending", 6: None, 7: "Paid"}


def test_changed_rows_does_not_broadcast_the_source(spark, capsys):
    stored, current = (spark.range(10).select("id", F.lit(v).alias("v")) for v in (1, 2))
    updates.changed_rows(stored, current, "id", ["v"]).explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_failed_update_keeps_the_earlier_rows(spark, warehouse, monkeypatch):
    load_fact_shop_order(make_sources(spark, shop_orders=_orders({1: "Pending"})), warehouse)

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(Warehouse, "_record", fail)
    now = make_sources(spark, shop_orders=_orders({1: "Paid"}))
    with pytest.raises(OSError):
        refresh_stored_orders(now, warehouse)
    assert [r.order_status for r in Warehouse(spark, warehouse.root).read("fact_shop_order").collect()] == ["Pending"]


def test_refreshed_dimensions_equal_a_new_load_under_the_old_keys(spark, sf001, tmp_root):
    from starloom.plans.warehouse_jobs import _aged_dimensions

    aged, fresh = _aged_dimensions(spark, sf001)
    keys = {t: {r[0]: r[1] for r in aged.read(t).select(n, k).collect()} for t, (n, k) in updates.DIMENSIONS.items() if k}
    first = refresh_stored_dimensions(aged, fresh)
    assert sum(u.updated_rows for u in first) > 0
    assert [u.updated_rows for u in refresh_stored_dimensions(aged, fresh)] == [0] * 5
    for table, held in keys.items():
        natural, key = updates.DIMENSIONS[table]
        assert {r[0]: r[1] for r in aged.read(table).select(natural, key).collect()} == held
    assert {r.column_name for r in updates.dimension_drift(aged, fresh).collect()} <= {"*", "dist_center_id"}


def test_rows_as_of_an_instant(spark):
    schema = "id bigint, name string"
    current = spark.createDataFrame([(1, "now"), (2, "same")], schema)
    history = spark.createDataFrame(
        [(5, 1, "tie", FEB), (4, 1, "first", FEB), (6, 1, "second", MAR), (7, 3, "deleted", MAR)],
        "version_id bigint, id bigint, name string, replaced_date timestamp_ntz",
    )

    def at(instant):
        return {r.id: r.name for r in as_of(current, history, instant).collect()}

    assert at(JAN) == {1: "first", 2: "same", 3: "deleted"}
    assert at(FEB) == {1: "second", 2: "same", 3: "deleted"}
    assert at(MAR) == {1: "now", 2: "same"}


def test_centre_versions_join_equal_neighbours_and_leave_gaps(spark):
    s = make_sources(
        spark,
        principals=[{"id": 1, "principal_name": "p"}],
        distributors=[{"id": 1, "distributor_name": "a"}, {"id": 2, "distributor_name": "Tech b"}],
        dist_centers=[{"id": 7, "dist_center_name": "c", "distributor_id": 1, "principal_id": 1, "created_date": MAR}],
    )
    s["distributors_history"] = spark.createDataFrame(
        [], "version_id bigint, id bigint, distributor_name string, city string, replaced_date timestamp_ntz"
    )
    columns = ["version_id", *s["dist_centers"].columns, "replaced_date"]

    def history(*rows):
        held = [{"dist_center_name": "c", "principal_id": 1, "created_date": JAN, "id": 7} | r for r in rows]
        return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in held], HISTORY_SCHEMAS["dist_centers_history"])

    def periods(*rows):
        found = versions.centre_versions(s | {"dist_centers_history": history(*rows)}).orderBy("dist_center_id", "version")
        return [(r.dist_center_id, r.version, r.valid_from, r.valid_to) for r in found.collect()]

    one, two = {"distributor_id": 1}, {"distributor_id": 2}
    assert periods(one | {"version_id": 1, "replaced_date": FEB}) == [(7, 1, None, None)]
    assert periods(
        one | {"version_id": 1, "replaced_date": JAN},
        two | {"version_id": 3, "replaced_date": FEB},
        one | {"version_id": 4, "replaced_date": FEB},  # never in force
        one | {"version_id": 9, "replaced_date": MAR, "id": 8},
    ) == [(7, 1, None, JAN), (7, 2, FEB, None), (8, 1, None, MAR)]


def _one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_suggested_links_match_brute_force(spark):
    rng = random.Random(5)
    names = ["".join(rng.choices("abé ", k=rng.randint(0, 6))) for _ in range(250)]
    names += [None, "x" * 3000, "x" * 2999 + "y", "x" * 3001]
    shops = [{"id": i, "shop_name": n, "created_date": JAN} for i, n in enumerate(names[::2])]
    ds = [{"id": i, "shop_name": n, "shop_code": "c", "created_date": JAN, "shop_id": rng.choice([None, 3, 9999])}
          for i, n in enumerate(names[1::2])]

    def plain(n):
        return " ".join((n or "").split()).lower()

    want = {}
    for d in ds:
        name = plain(d["shop_name"])
        if d["shop_id"] == 3 or not name:
            continue
        equal = [s["id"] for s in shops if plain(s["shop_name"]) == name]
        near = [s["id"] for s in shops if plain(s["shop_name"]) and _one_error(plain(s["shop_name"]), name)]
        if equal or near:
            want[d["id"]] = (0, len(equal), min(equal)) if equal else (1, len(near), min(near))
    got = suggest_shop_links(make_sources(spark, shops=shops, distributor_shops=ds)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want
    assert len(got) == len(want)
