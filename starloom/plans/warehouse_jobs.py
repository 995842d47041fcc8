"""Runnable warehouse jobs over a folder of source tables.

Every function takes ``(spark, source_dir)``, where ``source_dir`` holds the
operational tables as ``<name>.parquet``, builds a warehouse in a fresh
folder under ``spark.checkpoint.dir`` and returns a DataFrame read back from
what it wrote (a table, an audit or a change set).
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.functions import month_text
from starloom.plans import masking, updates, versions
from starloom.plans import warehouse as loads
from starloom.plans.refresh import AUDIT_TABLE, STEPS, audit_frame, month_starts, refresh, run_snapshots
from starloom.plans.quality import require_source_schemas
from starloom.session import scratch_path
from starloom.sources.export import publish_partitioned, read_partitioned
from starloom.sources.schemas import LOAD_AUDIT_SCHEMA
from starloom.sources.tables import read_as_of, read_sources, snapshot
from starloom.sources.warehouse import Warehouse

# Snapshot date of the earlier extract in the two-run scenarios.
EARLIER_CUTOFF = dt.date(2024, 1, 1)
# Dimension tables dated by created_date in the shop-dimension scenarios.
DIMENSION_SOURCES = ("dist_centers", "users", "shops", "distributor_shops")


def fresh_warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, scratch_path(spark, label))


def checked_sources(spark: SparkSession, source_dir: str):
    """The source tables, after checking their files carry the declared
    columns and types; a refresh never starts on a mismatched source."""
    require_source_schemas(spark, source_dir)
    return read_sources(spark, source_dir)


def _run(sources, wh: Warehouse, steps: tuple[int, ...]) -> None:
    for step, _, load in STEPS:
        if step in steps:
            load(sources, wh)


def full_load(spark: SparkSession, source_dir: str, steps: tuple[int, ...] = tuple(range(1, 9))) -> Warehouse:
    """A warehouse holding one load of the full tables (the given steps only)."""
    wh = fresh_warehouse(spark)
    _run(read_sources(spark, source_dir), wh, steps)
    return wh


def dim_dist_center_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The centre dimension after one load into an empty warehouse."""
    return full_load(spark, source_dir, (1,)).read("dim_dist_center")


def dim_user_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales-officer dimension after one load into an empty warehouse."""
    return full_load(spark, source_dir, (2,)).read("dim_user")


def dim_delivery_man_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery-man dimension after one load into an empty warehouse."""
    return full_load(spark, source_dir, (3,)).read("dim_delivery_man")


def dim_shop_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shop dimension after one load into an empty warehouse."""
    return full_load(spark, source_dir, (4,)).read("dim_shop")


def dim_distributor_shop_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distributor shops loaded after the centre, user and shop dimensions."""
    return full_load(spark, source_dir, (1, 2, 4, 5)).read("dim_distributor_shop")


def fact_shop_order_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact loaded after the five dimensions."""
    return full_load(spark, source_dir, (1, 2, 3, 4, 5, 7)).read("fact_shop_order")


def fact_shop_transaction_first_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact loaded after the dimensions and the order fact."""
    return full_load(spark, source_dir, (1, 2, 3, 4, 5, 7, 8)).read("fact_shop_transaction")


def distributor_shop_key_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys repaired when a second incremental run meets shops that arrived late.

    Run 1 loads the centre, user, shop and distributor-shop dimensions from
    the rows created before 2024; run 2 loads the same four from the full
    tables and repairs distributor shops' shop keys. Returns the change set.
    """
    sources = read_sources(spark, source_dir)
    wh = fresh_warehouse(spark)
    _run(snapshot(sources, EARLIER_CUTOFF, DIMENSION_SOURCES), wh, (1, 2, 4, 5))
    _run(sources, wh, (1, 2, 4, 5))
    _, changes = loads.repair_distributor_shop_keys(sources, wh)
    return changes


def refresh_empty_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of one full refresh into an empty warehouse."""
    wh = fresh_warehouse(spark)
    return audit_frame(spark, refresh(checked_sources(spark, source_dir), wh))


RUN_AUDIT_SCHEMA = StructType(
    [
        StructField("run", IntegerType()),
        StructField("step", IntegerType()),
        StructField("table_name", StringType()),
        StructField("rows_written", LongType()),
    ]
)


def two_run_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh from the rows dated before 2024, then from the full tables."""
    wh = fresh_warehouse(spark)
    runs = run_snapshots(checked_sources(spark, source_dir), wh, [EARLIER_CUTOFF, None])
    rows = [
        (i + 1, a.step, a.table_name, a.rows_written)
        for i, (_, audit) in enumerate(runs)
        for a in audit
    ]
    return spark.createDataFrame(rows, RUN_AUDIT_SCHEMA)


def rerun_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit of a second refresh on unchanged tables (all zero)."""
    wh = fresh_warehouse(spark)
    sources = checked_sources(spark, source_dir)
    refresh(sources, wh)
    return audit_frame(spark, refresh(sources, wh))


CATCHUP_SCHEMA = StructType(
    [
        StructField("cutoff", DateType()),
        StructField("step", IntegerType()),
        StructField("table_name", StringType()),
        StructField("rows_written", LongType()),
    ]
)

# Open-ended cutoff reported for the final run over the full tables.
FULL_TABLES_CUTOFF = dt.date(9999, 12, 31)


def monthly_catchup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the refresh at every month start from February 2022 to January
    2026, then once on the full tables."""
    wh = fresh_warehouse(spark)
    cutoffs: list = month_starts(dt.date(2022, 2, 1), dt.date(2026, 1, 1)) + [None]
    runs = run_snapshots(checked_sources(spark, source_dir), wh, cutoffs)
    rows = [
        (c or FULL_TABLES_CUTOFF, a.step, a.table_name, a.rows_written)
        for c, audit in runs
        for a in audit
    ]
    return spark.createDataFrame(rows, CATCHUP_SCHEMA)


RECONCILIATION_SOURCES = (
    ("dim_dist_center", "dist_centers", "dist_center_id"),
    ("dim_user", "users", "user_id"),
    ("dim_delivery_man", "users", "delivery_man_id"),
    ("dim_shop", "shops", "shop_id"),
    ("dim_distributor_shop", "distributor_shops", "distributor_shop_id"),
    ("fact_shop_order", "shop_orders", "shop_order_id"),
    ("fact_shop_transaction", "shop_order_transactions", "shop_transaction_id"),
)


def reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per warehouse table after a full refresh: source ids available, rows
    and ids loaded, ids left out. All counts are distributed aggregations;
    one small row per table is combined with a union."""
    sources = read_sources(spark, source_dir)
    wh = fresh_warehouse(spark)
    refresh(sources, wh)
    src_parts, loaded_parts = [], []
    for table, source, key in RECONCILIATION_SOURCES:
        src_parts.append(
            sources[source].agg(F.countDistinct("id").alias("source_rows")).select(
                F.lit(table).alias("table_name"), F.lit(source).alias("source_table"), "source_rows"
            )
        )
        loaded_parts.append(
            wh.read(table).agg(
                F.count(F.lit(1)).alias("loaded_rows"), F.countDistinct(key).alias("loaded_ids")
            ).select(F.lit(table).alias("table_name"), "loaded_rows", "loaded_ids")
        )
    src, loaded = src_parts[0], loaded_parts[0]
    for s_part, l_part in zip(src_parts[1:], loaded_parts[1:]):
        src, loaded = src.unionByName(s_part), loaded.unionByName(l_part)
    return src.join(loaded, "table_name", "inner").select(
        "table_name",
        "source_table",
        "source_rows",
        "loaded_rows",
        "loaded_ids",
        (F.col("source_rows") - F.col("loaded_ids")).alias("left_out"),
    )


def payment_double_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payments stored more than once in the payment fact, and the overstatement."""
    fact = fact_shop_transaction_first_load(spark, source_dir)
    return (
        fact.groupBy("shop_transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.first("amount_paid", ignorenulls=True).alias("amount_paid"))
        .filter(F.col("copies") > 1)
        .select(
            "shop_transaction_id",
            "copies",
            "amount_paid",
            (F.col("amount_paid") * (F.col("copies") - 1)).cast("decimal(28,2)").alias("overcount"),
        )
    )


def incremental_key_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose keys stayed NULL through two incremental runs but resolve
    in a fresh full load."""
    sources = read_sources(spark, source_dir)
    inc = fresh_warehouse(spark)
    run_snapshots(sources, inc, [EARLIER_CUTOFF, None])
    fresh = fresh_warehouse(spark)
    refresh(sources, fresh)
    a = inc.read("fact_shop_order").select(
        "shop_order_id",
        F.col("distributor_shop_key").alias("i_ds"),
        F.col("dist_center_key").alias("i_dc"),
        F.col("shop_key").alias("i_s"),
    )
    b = fresh.read("fact_shop_order").select(
        "shop_order_id",
        F.col("distributor_shop_key").alias("f_ds"),
        F.col("dist_center_key").alias("f_dc"),
        F.col("shop_key").alias("f_s"),
    )
    gaps = a.join(b.hint("merge"), "shop_order_id", "inner").select(
        "shop_order_id",
        (F.col("i_ds").isNull() & F.col("f_ds").isNotNull()).alias("gap_distributor_shop"),
        (F.col("i_dc").isNull() & F.col("f_dc").isNotNull()).alias("gap_dist_center"),
        (F.col("i_s").isNull() & F.col("f_s").isNotNull()).alias("gap_shop"),
    ).filter(F.col("gap_distributor_shop") | F.col("gap_dist_center") | F.col("gap_shop"))
    orders = sources["shop_orders"].select(
        F.col("id").alias("shop_order_id"), "distributor_shop_id", "dist_center_id", "shop_id"
    )
    return gaps.join(orders, "shop_order_id", "inner").select(
        "shop_order_id",
        "distributor_shop_id",
        "dist_center_id",
        "shop_id",
        "gap_distributor_shop",
        "gap_dist_center",
        "gap_shop",
    )


def frozen_shop_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shop dimension values frozen by an earlier run that a fresh load now
    gives differently (sign-up flag or officer name)."""
    sources = read_sources(spark, source_dir)
    inc = fresh_warehouse(spark)
    loads.load_dim_shop(snapshot(sources, EARLIER_CUTOFF, ("shops", "users")), inc)
    loads.load_dim_shop(sources, inc)
    fresh = fresh_warehouse(spark)
    loads.load_dim_shop(sources, fresh)
    a = inc.read("dim_shop").select(
        "shop_id", F.col("sign_up").alias("stored_sign_up"), F.col("rso_name").alias("stored_rso_name")
    )
    b = fresh.read("dim_shop").select(
        "shop_id", F.col("sign_up").alias("current_sign_up"), F.col("rso_name").alias("current_rso_name")
    )
    return (
        a.join(b, "shop_id", "inner")
        .filter(
            ~F.col("stored_sign_up").eqNullSafe(F.col("current_sign_up"))
            | ~F.col("stored_rso_name").eqNullSafe(F.col("current_rso_name"))
        )
        .select("shop_id", "stored_sign_up", "current_sign_up", "stored_rso_name", "current_rso_name")
    )


EXPORT_SCHEMA = StructType(
    [
        StructField("shop_order_id", LongType()),
        StructField("order_date", TimestampNTZType()),
        StructField("dist_center_key", LongType()),
        StructField("net_sales", DecimalType(18, 2)),
        StructField("amount_paid", DecimalType(18, 2)),
        StructField("order_status", StringType()),
        StructField("order_month", StringType()),
    ]
)


def orders_by_month_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact published as a folder partitioned by order month, read back."""
    fact = fact_shop_order_first_load(spark, source_dir)
    rows = fact.select(
        "shop_order_id",
        "order_date",
        "dist_center_key",
        "net_sales",
        "amount_paid",
        "order_status",
        month_text("order_date").alias("order_month"),
    )
    path = scratch_path(spark, "orders_by_month")
    publish_partitioned(rows, path, "order_month", "order_date")
    return read_partitioned(spark, path, EXPORT_SCHEMA)


# (table, foreign key column, referenced table, referenced key column)
FOREIGN_KEYS = (
    ("dim_distributor_shop", "dist_center_key", "dim_dist_center", "dist_center_key"),
    ("dim_distributor_shop", "shop_key", "dim_shop", "shop_key"),
    ("fact_shop_order", "distributor_shop_key", "dim_distributor_shop", "distributor_shop_key"),
    ("fact_shop_order", "dist_center_key", "dim_dist_center", "dist_center_key"),
    ("fact_shop_order", "shop_key", "dim_shop", "shop_key"),
    ("fact_shop_transaction", "shop_order_key", "fact_shop_order", "shop_order_key"),
)


def key_integrity(wh: Warehouse) -> DataFrame:
    """Per foreign key of the warehouse: rows, NULL keys and keys that resolve
    to no row of the referenced table (which must be 0)."""
    parts = []
    for table, column, ref_table, ref_key in FOREIGN_KEYS:
        refs = wh.read(ref_table).select(F.col(ref_key).alias("__ref")).distinct()
        fk = wh.read(table).select(F.col(column).alias("__fk"))
        joined = fk.join(refs.hint("merge"), F.col("__fk") == F.col("__ref"), "left")
        parts.append(
            joined.agg(
                F.count(F.lit(1)).alias("rows"),
                F.sum(F.col("__fk").isNull().cast("long")).alias("null_keys"),
                F.sum((F.col("__fk").isNotNull() & F.col("__ref").isNull()).cast("long")).alias("unresolved_keys"),
            ).select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.lit(ref_table).alias("references"),
                "rows",
                F.coalesce(F.col("null_keys"), F.lit(0)).alias("null_keys"),
                F.coalesce(F.col("unresolved_keys"), F.lit(0)).alias("unresolved_keys"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_key_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Foreign-key integrity of the warehouse after two incremental runs
    (before 2024, then the full tables), including repaired keys."""
    wh = fresh_warehouse(spark)
    run_snapshots(read_sources(spark, source_dir), wh, [EARLIER_CUTOFF, None])
    return key_integrity(wh)


def load_audit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored load audit after two incremental runs: one row per run and
    step with rows written, status and seconds, read back from the warehouse."""
    wh = fresh_warehouse(spark)
    run_snapshots(read_sources(spark, source_dir), wh, [EARLIER_CUTOFF, None])
    return spark.read.schema(LOAD_AUDIT_SCHEMA).parquet(wh.path(AUDIT_TABLE))


DIMENSION_STEPS = (1, 2, 3, 4, 5)


def _aged_dimensions(spark: SparkSession, source_dir: str) -> tuple[Warehouse, Warehouse]:
    """Dimensions loaded from the tables as they stood at the earlier cutoff and
    then incrementally from the current ones, beside a single load of the latter."""
    sources = read_sources(spark, source_dir)
    aged = fresh_warehouse(spark)
    _run(snapshot(read_as_of(spark, source_dir, EARLIER_CUTOFF), EARLIER_CUTOFF, DIMENSION_SOURCES), aged, DIMENSION_STEPS)
    _run(sources, aged, DIMENSION_STEPS)
    fresh = fresh_warehouse(spark)
    _run(sources, fresh, DIMENSION_STEPS)
    return aged, fresh


def dimension_drift_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text values of every dimension that changed in the source after the row was stored."""
    return updates.dimension_drift(*_aged_dimensions(spark, source_dir))


def refresh_stored_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overwrite outdated values in all stored dimension rows; how many changed per dimension."""
    done = updates.refresh_stored_dimensions(*_aged_dimensions(spark, source_dir))
    return spark.createDataFrame(
        [(u.dimension, u.stored_rows, u.updated_rows, u.absent_rows) for u in done],
        "dimension string, stored_rows bigint, updated_rows bigint, absent_rows bigint",
    )


def dist_center_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of every centre with its period and the orders credited to it."""
    histories = [f"{t}_history" for t in ("dist_centers", "distributors")]
    sources = read_sources(spark, source_dir, ["dist_centers", "distributors", "principals", "shop_orders", *histories])
    wh = Warehouse(spark, scratch_path(spark, "centre-versions"), versions.VERSION_SCHEMAS)
    versions.load_centre_versions(sources, wh)
    return versions.sales_by_centre_version(wh)


def share_masked_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """A masked copy of a refreshed warehouse, under a secret that nobody keeps; its masked columns."""
    wh, copy = fresh_warehouse(spark), fresh_warehouse(spark, "masked")
    refresh(checked_sources(spark, source_dir), wh)
    masking.publish_masked(wh, copy, secrets.token_bytes(32))
    return masking.masked_columns(copy)
