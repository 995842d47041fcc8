import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starloom.plans import warehouse as loads
from starloom.plans.refresh import STEPS, RefreshFailed, refresh
from starloom.plans.warehouse_jobs import key_integrity
from starloom.sources.tables import read_sources, source_path
from starloom.sources.warehouse import ColumnMismatch, Warehouse
from tests.conftest import make_sources

T0 = dt.datetime(2023, 1, 1)


def _run(sources, wh, steps):
    for step, _, load in STEPS:
        if step in steps:
            load(sources, wh)


def test_existing_id_is_skipped_whatever_its_attributes(spark, warehouse):
    s1 = make_sources(spark, users=[{"id": "U1", "first_name": "Old", "created_date": T0}],
                      user_roles=[{"user_id": "U1", "role_id": 4}])
    assert loads.load_dim_user(s1, warehouse).rows_written == 1
    s2 = make_sources(spark, users=[{"id": "U1", "first_name": "New", "created_date": T0}],
                      user_roles=[{"user_id": "U1", "role_id": 4}])
    assert loads.load_dim_user(s2, warehouse).rows_written == 0
    assert [r.first_name for r in warehouse.read("dim_user").collect()] == ["Old"]


def test_role_semi_join_gives_one_row_per_user(spark, warehouse):
    roles = [("A", 4), ("A", 4), ("B", 1), ("B", 4), ("C", 1), ("Z", 4)]
    s = make_sources(
        spark,
        users=[{"id": u, "created_date": T0} for u in "ABCD"],
        user_roles=[{"user_id": u, "role_id": r} for u, r in roles],
    )
    loads.load_dim_user(s, warehouse)
    assert sorted(r.user_id for r in warehouse.read("dim_user").collect()) == ["A", "B"]


def test_excluded_centre_still_staffs_delivery_men(spark, warehouse):
    s = make_sources(
        spark,
        distributors=[{"id": 1, "distributor_name": "Acme"}, {"id": 2, "distributor_name": "Nortech Supply"}],
        principals=[{"id": 1, "principal_name": "P"}],
        dist_centers=[
            {"id": 10, "dist_center_name": "ok", "distributor_id": 1, "principal_id": 1, "created_date": T0},
            {"id": 20, "dist_center_name": "junk", "distributor_id": 2, "principal_id": 1, "created_date": T0},
            {"id": 30, "dist_center_name": "orphan", "distributor_id": 9, "principal_id": 1, "created_date": T0},
        ],
        users=[{"id": "U1", "dist_center_id": 20, "created_date": T0}, {"id": "U2", "dist_center_id": 99, "created_date": T0}],
    )
    _run(s, warehouse, (1, 3))
    assert [r.dist_center_id for r in warehouse.read("dim_dist_center").collect()] == [10]
    assert [(r.delivery_man_id, r.dist_center_name) for r in warehouse.read("dim_delivery_man").collect()] == [("U1", "junk")]


def test_sign_up_is_decided_per_code(spark, warehouse):
    s = make_sources(
        spark,
        shops=[
            {"id": 1, "shop_code": "VS1", "national_id": "N1", "shop_name": "a", "created_date": T0},
            {"id": 2, "shop_code": "vs1 ", "national_id": None, "shop_name": "b", "created_date": T0},
            {"id": 3, "shop_code": None, "national_id": "N1", "shop_name": "c", "created_date": T0},
            {"id": 4, "shop_code": " VS1", "national_id": "N9", "shop_name": "d", "created_date": T0},
        ],
        users=[{"id": "U1", "national_id": "n1 ", "created_date": T0}, {"id": "U2", "national_id": "N1", "created_date": T0}],
    )
    loads.load_dim_shop(s, warehouse)
    got = {r.shop_id: r.sign_up for r in warehouse.read("dim_shop").collect()}
    assert got == {1: "Yes", 2: "Yes", 3: "No", 4: "No"}


def test_officer_without_role_named_only_in_shop_dimension(spark, warehouse):
    s = make_sources(
        spark,
        users=[{"id": "R1", "first_name": "Ali", "last_name": "Khan", "created_date": T0}],
        shops=[{"id": 1, "shop_name": "s", "rso_id": "R1", "created_date": T0}],
        distributor_shops=[{"id": 5, "shop_code": "D5", "shop_id": 1, "induction_rso_id": "R1", "created_date": T0}],
    )
    _run(s, warehouse, (1, 2, 4, 5))
    assert warehouse.read("dim_shop").collect()[0].rso_name == "Ali Khan"
    ds = warehouse.read("dim_distributor_shop").collect()[0]
    assert ds.rso_name is None and ds.shop_key == warehouse.read("dim_shop").collect()[0].shop_key


def test_orders_keep_null_keys_when_dimensions_arrive_later(spark, warehouse):
    order = {"id": 1, "distributor_shop_id": 5, "dist_center_id": 10, "shop_id": 1, "order_date": T0,
             "net_sales": 1, "original_net_sales": 1, "order_amount_to_pay": 1, "invoice_number": "I"}
    first = make_sources(spark, shop_orders=[order])
    _run(first, warehouse, range(1, 9))
    later = make_sources(
        spark,
        shop_orders=[order],
        shops=[{"id": 1, "shop_name": "s", "created_date": T0}],
        distributor_shops=[{"id": 5, "shop_code": "D5", "shop_id": 1, "created_date": T0}],
    )
    _run(later, warehouse, range(1, 9))
    row = warehouse.read("fact_shop_order").collect()
    assert len(row) == 1 and (row[0].distributor_shop_key, row[0].dist_center_key, row[0].shop_key) == (None, None, None)


def _payment(i, qr="QR1", status="Paid", order=1):
    return {"id": i, "transaction_id": f"T{i}", "amount": 5, "order_status": status, "created_date": T0,
            "delivery_qr_code": qr, "shop_order_id": order}


def test_paid_payment_waits_for_its_order_and_delivery_man(spark, warehouse):
    tr = [_payment(1)]
    _run(make_sources(spark, shop_order_transactions=tr), warehouse, range(1, 9))
    assert warehouse.read("fact_shop_transaction").count() == 0
    full = make_sources(
        spark,
        shop_order_transactions=tr,
        shop_orders=[{"id": 1, "distributor_shop_id": 1, "order_date": T0, "net_sales": 1, "original_net_sales": 1,
                      "order_amount_to_pay": 1, "invoice_number": "I"}],
        dist_centers=[{"id": 1, "dist_center_name": "c", "created_date": T0}],
        users=[{"id": "U1", "first_name": "A", "last_name": "B", "qr_code": "qr1 ", "dist_center_id": 1, "created_date": T0}],
    )
    _run(full, warehouse, range(1, 9))
    assert [r.deliveryman_name for r in warehouse.read("fact_shop_transaction").collect()] == ["A B"]


@pytest.mark.parametrize("names, rows", [((("A", "B"), ("A", "B")), 1), ((("A", "B"), ("C", "D")), 2)])
def test_shared_qr_code_fans_out_only_for_different_names(spark, warehouse, names, rows):
    s = make_sources(
        spark,
        shop_order_transactions=[_payment(1), _payment(1)],
        shop_orders=[{"id": 1, "distributor_shop_id": 1, "order_date": T0, "net_sales": 1, "original_net_sales": 1,
                      "order_amount_to_pay": 1, "invoice_number": "I"}],
        dist_centers=[{"id": 1, "dist_center_name": "c", "created_date": T0}],
        users=[{"id": f"U{i}", "first_name": f, "last_name": l, "qr_code": "QR1", "dist_center_id": 1, "created_date": T0}
               for i, (f, l) in enumerate(names)],
    )
    _run(s, warehouse, range(1, 9))
    assert warehouse.read("fact_shop_transaction").count() == rows


def test_status_spelling_kept_and_leading_space_not_paid(spark, warehouse):
    statuses = ["Paid", "PAID ", " Paid", "Pending", None]
    s = make_sources(
        spark,
        shop_order_transactions=[_payment(i, status=st) for i, st in enumerate(statuses)],
        shop_orders=[{"id": 1, "distributor_shop_id": 1, "order_date": T0, "net_sales": 1, "original_net_sales": 1,
                      "order_amount_to_pay": 1, "invoice_number": "I"}],
        dist_centers=[{"id": 1, "dist_center_name": "c", "created_date": T0}],
        users=[{"id": "U1", "first_name": "A", "last_name": "B", "qr_code": "QR1", "dist_center_id": 1, "created_date": T0}],
    )
    _run(s, warehouse, range(1, 9))
    assert sorted(r.transaction_status for r in warehouse.read("fact_shop_transaction").collect()) == ["PAID ", "Paid"]


def test_empty_delta_writes_no_files(spark, warehouse, sf001):
    from starloom.sources.tables import read_sources

    sources = read_sources(spark, sf001)
    refresh(sources, warehouse)
    before = sorted(glob.glob(f"{warehouse.root}/dim_*/**", recursive=True) + glob.glob(f"{warehouse.root}/fact_*/**", recursive=True))
    snapshot = {t: sorted(map(tuple, warehouse.read(t).collect())) for t in warehouse.schemas}
    audit = refresh(sources, warehouse)
    assert [a.rows_written for a in audit] == [0] * 8 and {a.status for a in audit} == {"ok"}
    after = sorted(glob.glob(f"{warehouse.root}/dim_*/**", recursive=True) + glob.glob(f"{warehouse.root}/fact_*/**", recursive=True))
    assert before == after
    assert snapshot == {t: sorted(map(tuple, warehouse.read(t).collect())) for t in warehouse.schemas}


def test_failed_step_keeps_earlier_loads_and_rerun_completes(spark, tmp_root, sf001):
    from starloom.sources.tables import read_sources

    sources = read_sources(spark, sf001)
    broken = dict(sources)
    # a shops table that fails when read: stands in for an outage at step 4
    broken["shops"] = sources["shops"].withColumn("id", F.raise_error(F.lit("source unavailable")).cast("bigint"))
    wh = Warehouse(spark, f"{tmp_root}/wh")
    with pytest.raises(RefreshFailed) as err:
        refresh(broken, wh)
    assert [(a.step, a.status) for a in err.value.audit] == [(1, "ok"), (2, "ok"), (3, "ok"), (4, "failed")]
    assert not wh.exists("dim_shop") and wh.exists("dim_user")
    audit = refresh(sources, wh)
    single = Warehouse(spark, f"{tmp_root}/single")
    expected = refresh(sources, single)
    assert [a.rows_written for a in audit][:3] == [0, 0, 0]
    assert [a.rows_written for a in audit][3:] == [a.rows_written for a in expected][3:]
    for table, key in [("fact_shop_order", "shop_order_id"), ("dim_shop", "shop_id")]:
        assert wh.read(table).select(key).distinct().count() == wh.read(table).count()
        assert wh.read(table).count() == single.read(table).count()
    audit_rows = spark.read.parquet(wh.path("load_audit")).filter(F.col("status") == "failed").count()
    assert audit_rows == 1


def test_steps_after_a_failed_one_write_nothing(spark, tmp_root, sf001):
    from starloom.sources.tables import read_sources

    def fail(sources, wh):
        raise OSError("source unavailable")

    wh = Warehouse(spark, f"{tmp_root}/wh")
    steps = [(step, table, fail if step == 2 else load) for step, table, load in STEPS]
    with pytest.raises(RefreshFailed) as err:
        refresh(read_sources(spark, sf001), wh, steps)
    assert [(a.step, a.status) for a in err.value.audit] == [(1, "ok"), (2, "failed")]
    assert [t for t in wh.schemas if wh.exists(t)] == ["dim_dist_center"]


def test_append_checks_column_names(spark, warehouse):
    bad = spark.createDataFrame([("U1",)], "userid string")
    with pytest.raises(ColumnMismatch):
        warehouse.append("dim_user", bad)
    assert not os.path.exists(warehouse.path("dim_user"))


def test_two_runs_write_each_id_once_and_keep_first_values(spark, tmp_root, sf01):
    from starloom.plans.refresh import run_snapshots
    from starloom.sources.tables import read_sources

    sources = read_sources(spark, sf01)
    wh = Warehouse(spark, f"{tmp_root}/wh")
    runs = run_snapshots(sources, wh, [dt.date(2024, 1, 1), None])
    for table, key in [("dim_shop", "shop_id"), ("dim_distributor_shop", "distributor_shop_id"),
                       ("fact_shop_order", "shop_order_id"), ("dim_user", "user_id")]:
        df = wh.read(table)
        assert df.select(key).distinct().count() == df.count()
    repaired = runs[1][1][5]
    assert repaired.step == 6 and repaired.rows_written > 0
    single = Warehouse(spark, f"{tmp_root}/single")
    refresh(sources, single)
    assert wh.read("fact_shop_transaction").count() == single.read("fact_shop_transaction").count()


def _without_shop_key(rows):
    return {r[:5] + r[6:] for r in rows}


def test_stored_rows_change_only_through_the_key_repair(spark, tmp_root, sf001):
    from starloom.plans.refresh import run_snapshots
    from starloom.sources.tables import read_sources

    sources = read_sources(spark, sf001)
    wh = Warehouse(spark, f"{tmp_root}/wh")
    run_snapshots(sources, wh, [dt.date(2024, 1, 1)])
    before = {t: {tuple(r) for r in wh.read(t).collect()} for t in wh.schemas}
    run_snapshots(sources, wh, [None])
    for table, rows in before.items():
        after = {tuple(r) for r in wh.read(table).collect()}
        if table == "dim_distributor_shop":
            # only shop_key (column 5) may change, and never back to NULL
            assert _without_shop_key(rows) <= _without_shop_key(after)
            old = {r[1]: r[5] for r in rows}
            new = {r[1]: r[5] for r in after}
            assert all(new[k] is not None for k, v in old.items() if v is not None)
        else:
            assert rows <= after


def test_refresh_job_refuses_mismatched_sources(spark, tmp_root, sf001):
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from starloom.plans.quality import SchemaMismatch
    from starloom.plans.warehouse_jobs import refresh_empty_warehouse

    folder = f"{tmp_root}/sources"
    os.makedirs(folder)
    for name in os.listdir(sf001):
        if os.path.isfile(f"{sf001}/{name}"):
            shutil.copyfile(f"{sf001}/{name}", f"{folder}/{name}")
    table = pq.read_table(f"{folder}/principals.parquet")
    # made-up damage for the test: the id column arrives as text
    pq.write_table(table.set_column(0, "id", pa.array([str(x) for x in table.column(0).to_pylist()])),
                   f"{folder}/principals.parquet")
    with pytest.raises(SchemaMismatch):
        refresh_empty_warehouse(spark, folder)


def test_schema_check_looks_at_every_file(spark, tmp_root, sf001):
    import os
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from starloom.plans.quality import source_schema_check

    folder = f"{tmp_root}/sources"
    os.makedirs(f"{folder}/principals.parquet")
    for name in os.listdir(sf001):
        if os.path.isfile(f"{sf001}/{name}") and name != "principals.parquet":
            shutil.copyfile(f"{sf001}/{name}", f"{folder}/{name}")
    table = pq.read_table(f"{sf001}/principals.parquet")
    pq.write_table(table, f"{folder}/principals.parquet/part-0.parquet")
    assert source_schema_check(spark, folder).filter("not ok").count() == 0
    # made-up damage for the test: in a second file the id column is text
    pq.write_table(table.set_column(0, "id", pa.array([str(x) for x in table.column(0).to_pylist()])),
                   f"{folder}/principals.parquet/part-1.parquet")
    bad = source_schema_check(spark, folder).filter("not ok").collect()
    assert [(r.table_name, r.column_name, r.found_type) for r in bad] == [("principals", "id", "string")]


def test_failed_publish_of_a_rewrite_keeps_the_table(warehouse, monkeypatch):
    from starloom.sources.schemas import WAREHOUSE_SCHEMAS

    schema = WAREHOUSE_SCHEMAS["dim_shop"]

    def rows(key):
        values = {"shop_key": key, "shop_id": 5}
        return warehouse.spark.createDataFrame([tuple(values.get(f.name) for f in schema)], schema)

    def stored():
        return [r.shop_key for r in Warehouse(warehouse.spark, warehouse.root).read("dim_shop").collect()]

    warehouse.append("dim_shop", rows(1))
    record = Warehouse._record

    def fail(*args):
        raise OSError("made up for the test")

    monkeypatch.setattr(Warehouse, "_record", fail)
    with pytest.raises(OSError):
        warehouse.replace("dim_shop", rows(2))
    assert stored() == [1]
    monkeypatch.setattr(Warehouse, "_record", record)
    warehouse.replace("dim_shop", rows(2))
    assert stored() == [2]
    warehouse.append("dim_shop", rows(3))
    assert sorted(stored()) == [2, 3]


def test_key_integrity_does_not_broadcast_keys(spark, warehouse, capsys):
    for table in ("fact_shop_order", "fact_shop_transaction"):
        columns = [F.lit(1).cast(f.dataType).alias(f.name) for f in warehouse.schemas[table] if "date" not in f.name]
        dates = [F.lit(None).cast(f.dataType).alias(f.name) for f in warehouse.schemas[table] if "date" in f.name]
        warehouse.append(table, spark.range(1).select(*columns, *dates).select(*warehouse.schemas[table].names))
    report = key_integrity(warehouse)
    report.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    found = {r.column_name: (r.rows, r.unresolved_keys) for r in report.collect() if r.table_name == "fact_shop_transaction"}
    assert found == {"shop_order_key": (1, 0)}


@pytest.fixture(scope="module")
def small_loaded(spark):
    """Stored tables small enough for Spark to broadcast any of them, and a warehouse loaded from them."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    made = make_sources(
        spark,
        principals=[{"id": 1, "principal_name": "P"}],
        distributors=[{"id": 1, "distributor_name": "Acme"}],
        dist_centers=[{"id": 1, "dist_center_name": "C", "distributor_id": 1, "principal_id": 1, "created_date": T0}],
        users=[{"id": "U1", "national_id": "N1", "qr_code": "QR1", "dist_center_id": 1, "created_date": T0}],
        user_roles=[{"user_id": "U1", "role_id": 4}],
        shops=[{"id": 1, "shop_code": "S1", "national_id": "N1", "rso_id": "U1", "created_date": T0}],
        distributor_shops=[{"id": 1, "shop_id": 1, "dist_center_id": 1, "induction_rso_id": "U1", "created_date": T0}],
        shop_orders=[{"id": 1, "distributor_shop_id": 1, "dist_center_id": 1, "shop_id": 1, "order_date": T0}],
        shop_order_transactions=[_payment(1)],
    )
    for name, rows in made.items():
        rows.coalesce(1).write.parquet(source_path(root, name))
    sources, wh = read_sources(spark, root), Warehouse(spark, f"{root}/warehouse")
    assert [a.rows_written for a in refresh(sources, wh)] == [1, 1, 1, 1, 1, 0, 1, 1]
    return sources, wh


@pytest.mark.parametrize(
    ("rows", "centre_joins"),
    [
        (loads.dim_user_delta, 0),
        (loads.dim_shop_delta, 0),
        (loads.dim_distributor_shop_delta, 1),
        (loads.distributor_shop_key_changes, 0),
        (loads.fact_shop_order_delta, 1),
        (loads.fact_shop_transaction_delta, 0),
    ],
)
def test_loads_broadcast_centres_only(small_loaded, capsys, rows, centre_joins):
    rows(*small_loaded).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan
    assert plan.count("BroadcastHashJoin") == centre_joins


def test_conflicting_shop_keys_stop_the_repair(spark, warehouse):
    from starloom.operators.keys import ConflictingKeys
    from starloom.plans.warehouse import repair_distributor_shop_keys
    from starloom.sources.schemas import WAREHOUSE_SCHEMAS

    def load(table, *rows):
        schema = WAREHOUSE_SCHEMAS[table]
        warehouse.append(table, spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], schema))

    load("dim_shop", {"shop_key": 1, "shop_id": 7}, {"shop_key": 2, "shop_id": 7})
    load("dim_distributor_shop", {"distributor_shop_key": 1, "distributor_shop_id": 3, "shop_key": None})
    with pytest.raises(ConflictingKeys):
        repair_distributor_shop_keys(make_sources(spark, distributor_shops=[{"id": 3, "shop_id": 7}]), warehouse)
    assert [r.shop_key for r in warehouse.read("dim_distributor_shop").collect()] == [None]


def test_catch_up_over_three_cutoffs_adds_up_to_one_full_load(spark, sf001, tmp_root):
    from starloom.plans.refresh import run_snapshots
    from starloom.sources.tables import read_sources

    sources = read_sources(spark, sf001)
    wh = Warehouse(spark, f"{tmp_root}/steps")
    runs = run_snapshots(sources, wh, [dt.date(2023, 1, 1), dt.date(2024, 7, 1), None])
    whole = Warehouse(spark, f"{tmp_root}/whole")
    want = {a.table_name: a.rows_written for a in refresh(sources, whole) if a.rows_written and a.step != 6}
    got = {}
    for _, audit in runs:
        for a in audit:
            if a.step != 6:  # the repair changes keys and adds no rows
                got[a.table_name] = got.get(a.table_name, 0) + a.rows_written
    assert {t: n for t, n in got.items() if n} == want
    assert all(runs[i][1][-1].rows_written > 0 for i in range(3))

    # the same warehouse: keys resolve, and the stored audit lists every step of every run
    from starloom.plans.refresh import AUDIT_TABLE
    from starloom.plans.warehouse_jobs import key_integrity

    checks = key_integrity(wh).collect()
    assert all(r.unresolved_keys == 0 and 0 <= r.null_keys < r.rows for r in checks)
    stored = spark.read.parquet(wh.path(AUDIT_TABLE)).collect()
    assert sorted((r.step, r.table_name, r.rows_written) for r in stored) == sorted(
        (a.step, a.table_name, a.rows_written) for _, audit in runs for a in audit
    )


def test_republishing_one_month_leaves_the_others_alone(spark, tmp_root):
    from starloom.sources.export import publish_partitioned

    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02")], "id int, month string")
    publish_partitioned(rows, f"{tmp_root}/months", "month", "id")
    january = set(glob.glob(f"{tmp_root}/months/month=2024-01/*.parquet"))
    publish_partitioned(rows.filter("id = 2").withColumn("id", F.lit(7)), f"{tmp_root}/months", "month", "id")
    assert set(glob.glob(f"{tmp_root}/months/month=2024-01/*.parquet")) == january
    stored = spark.read.schema("id int, month string").parquet(f"{tmp_root}/months")
    assert sorted(map(tuple, stored.collect())) == [(1, "2024-01"), (7, "2024-02")]
