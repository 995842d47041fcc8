"""The centre dimension with every version and the period it was in force.

A centre's row combines three tables, so its history is the combined history of
its own row and its distributor's. Periods start inclusive and end exclusive;
NULL means no start or no end.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from starloom.functions import EXCLUDED_DISTRIBUTOR_PATTERNS, contains_any
from starloom.operators.incremental import incremental_load
from starloom.operators.skew import skew_join
from starloom.plans.common import money_sum
from starloom.sources.warehouse import Warehouse

ATTRIBUTES = ("dist_center_name", "distributor_name", "city", "principal_name")

VERSION_SCHEMAS = {
    "dim_dist_center_version": StructType(
        [
            StructField("dist_center_version_key", LongType()),
            StructField("dist_center_id", LongType()),
            StructField("version", IntegerType()),
            StructField("valid_from", TimestampNTZType()),
            StructField("valid_to", TimestampNTZType()),
            *[StructField(c, StringType()) for c in ATTRIBUTES],
        ]
    ),
    "fact_centre_order": StructType(
        [
            StructField("shop_order_id", LongType()),
            StructField("dist_center_version_key", LongType()),
            StructField("order_date", TimestampNTZType()),
            StructField("net_sales", DecimalType(18, 2)),
        ]
    ),
}


def row_versions(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every version of a table's rows with ``valid_from`` and ``valid_to``.

    A replaced version ends at its ``replaced_date``, the current row has no end.
    Of versions replaced at one instant, only that with the smallest
    ``version_id`` was ever in force.
    """
    columns = current.columns
    replaced = history.groupBy("id", F.col("replaced_date").alias("valid_to")).agg(
        F.min_by(F.struct(*columns), "version_id").alias("row")
    )
    now = current.select("id", F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.struct(*columns).alias("row"))
    in_order = Window.partitionBy("id").orderBy(F.col("valid_to").asc_nulls_last())
    every = replaced.unionByName(now).withColumn("valid_from", F.lag("valid_to").over(in_order))
    return every.select("row.*", "valid_from", "valid_to")


def _overlap(a: DataFrame, b: DataFrame, on: Column) -> DataFrame:
    """Pairs of rows in force at the same time, with their common period."""
    both = a.join(b.withColumnsRenamed({"valid_from": "__from", "valid_to": "__to"}), on)
    # greatest and least pass over NULLs, so an open side takes the other's bound
    both = both.withColumn("valid_from", F.greatest("valid_from", "__from"))
    both = both.withColumn("valid_to", F.least("valid_to", "__to")).drop("__from", "__to")
    return both.filter("valid_from is null or valid_to is null or valid_from < valid_to")


def _joined_periods(rows: DataFrame, key: str, attributes: Sequence[str]) -> DataFrame:
    """``rows`` with adjacent periods of equal attributes made one, numbered by time as ``version``."""
    in_order = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    same = reduce(and_, [F.col(c).eqNullSafe(F.lag(c).over(in_order)) for c in attributes])
    goes_on = F.coalesce(same & (F.lag("valid_to").over(in_order) == F.col("valid_from")), F.lit(False))
    numbered = rows.withColumn("__new", (~goes_on).cast("int"))
    numbered = numbered.withColumn("version", F.sum("__new").over(in_order).cast("int"))
    return numbered.groupBy(key, "version").agg(
        F.when(~F.bool_or(F.col("valid_from").isNull()), F.min("valid_from")).alias("valid_from"),
        F.when(~F.bool_or(F.col("valid_to").isNull()), F.max("valid_to")).alias("valid_to"),
        *[F.first(c).alias(c) for c in attributes],
    )


def centre_versions(
    sources: Mapping[str, DataFrame], patterns: Sequence[str] = EXCLUDED_DISTRIBUTOR_PATTERNS
) -> DataFrame:
    """One row per centre and unbroken period with the same attributes.

    ``sources`` also holds the histories of centres and distributors. Periods in
    which the centre dimension leaves a centre out have no row.
    """
    centres = row_versions(sources["dist_centers"], sources["dist_centers_history"]).select(
        F.col("id").alias("dist_center_id"), "dist_center_name", "distributor_id", "principal_id", "valid_from", "valid_to"
    )
    distributors = row_versions(sources["distributors"], sources["distributors_history"]).withColumnRenamed("id", "__d_id")
    principals = sources["principals"].select(F.col("id").alias("__p_id"), "principal_name")
    rows = _overlap(centres, distributors, F.col("distributor_id") == F.col("__d_id"))
    rows = rows.filter(F.col("distributor_name").isNotNull() & ~contains_any("distributor_name", patterns))
    rows = rows.join(principals, F.col("principal_id") == F.col("__p_id"))
    return _joined_periods(rows, "dist_center_id", ATTRIBUTES)


def credited_orders(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Orders with the key of the version of their centre that was in force when they were placed.

    Orders of centres without such a version drop. A centre's versions travel as
    one array, so each order meets one row however hot its centre is.
    """
    by_centre = versions.groupBy(F.col("dist_center_id").alias("__centre")).agg(
        F.collect_list(F.struct("dist_center_version_key", "valid_from", "valid_to")).alias("__versions")
    )
    joined = skew_join(
        orders.select(F.col("id").alias("shop_order_id"), "dist_center_id", "order_date", "net_sales"),
        by_centre,
        "dist_center_id",
        "__centre",
    )

    def in_force(v: Column) -> Column:
        begun = v["valid_from"].isNull() | (v["valid_from"] <= F.col("order_date"))
        return begun & (v["valid_to"].isNull() | (F.col("order_date") < v["valid_to"]))

    key = F.get(F.filter("__versions", in_force), 0)["dist_center_version_key"]
    keyed = joined.withColumn("dist_center_version_key", key).filter("dist_center_version_key is not null")
    return keyed.select(*VERSION_SCHEMAS["fact_centre_order"].names)


def load_centre_versions(sources: Mapping[str, DataFrame], wh: Warehouse) -> None:
    """Write the versioned centres and the orders credited to them into an empty ``wh``."""
    versions = centre_versions(sources).withColumn("__order", F.struct("dist_center_id", "version"))
    incremental_load(wh, "dim_dist_center_version", versions, "__order", "dist_center_version_key")
    orders = credited_orders(sources["shop_orders"], wh.read("dim_dist_center_version"))
    wh.append("fact_centre_order", orders)


def sales_by_centre_version(wh: Warehouse) -> DataFrame:
    """Each stored centre version with its number of orders and their net sales."""
    totals = wh.read("fact_centre_order").groupBy("dist_center_version_key").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("net_sales").alias("net_sales")
    )
    joined = wh.read("dim_dist_center_version").join(totals, "dist_center_version_key", "left")
    return joined.select(
        "dist_center_id",
        "version",
        "valid_from",
        "valid_to",
        *ATTRIBUTES,
        F.coalesce("orders", F.lit(0).cast("bigint")).alias("orders"),
        F.coalesce("net_sales", F.lit(0).cast("decimal(28,2)")).alias("net_sales"),
    )
