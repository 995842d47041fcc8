"""Physical-plan properties the jobs are written for."""

import contextlib
import datetime as dt
import io

from starloom.plans import sales
from starloom.plans.warehouse import fact_shop_transaction_rows
from starloom.sources.tables import read_sources, snapshot
from starloom.sources.warehouse import Warehouse


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "2000")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_snapshot_filter_reaches_parquet_scan(spark, sf001):
    s = snapshot(read_sources(spark, sf001), dt.date(2024, 1, 1))
    plan = _plan(s["shop_orders"].select("id"))
    assert "PushedFilters: [IsNotNull(order_date), LessThan(order_date" in plan


def test_column_pruning_reads_only_needed_columns(spark, sf001):
    df = sales.monthly_sales_by_dist_center(read_sources(spark, sf001))
    plan = _plan(df)
    assert "ReadSchema: struct<dist_center_id:bigint,order_date:timestamp_ntz,net_sales:decimal(18,2),amount_paid:decimal(18,2),order_status:string>" in plan


def test_payment_load_has_no_python(spark, sf001, tmp_root):
    wh = Warehouse(spark, f"{tmp_root}/wh")
    rows = fact_shop_transaction_rows(read_sources(spark, sf001)["shop_order_transactions"], wh)
    plan = _plan(rows)
    assert "Python" not in plan and "CartesianProduct" not in plan
