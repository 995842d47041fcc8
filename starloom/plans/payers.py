"""How many distinct distributor shops paid in any period, from small daily summaries.

A summary is a HyperLogLog sketch of the shops that paid on a day. Sketches of
several days, or of several runs over one day, merge into that of all of them, so
a shop counts once however often it paid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import is_paid

# 2**14 registers: estimates are off by 0.8 % in one of three cases.
SKETCH_BITS = 14


def append_daily_payers(transactions: DataFrame, orders: DataFrame, path: str) -> None:
    """Add the payments in ``transactions`` to the summaries stored in ``path``.

    Earlier payments are not read. Payments of unknown orders drop; repeated rows
    change nothing.
    """
    shop_of = orders.select(F.col("id").alias("__order"), "distributor_shop_id")
    paid = transactions.filter(is_paid("order_status")).select("shop_order_id", F.to_date("created_date").alias("day"))
    daily = paid.join(shop_of, F.col("shop_order_id") == F.col("__order")).groupBy("day").agg(
        F.hll_sketch_agg("distributor_shop_id", F.lit(SKETCH_BITS)).alias("shops")
    )
    daily.write.mode("append").parquet(path)


def paying_shops(spark: SparkSession, path: str, period: Column) -> DataFrame:
    """Estimated paying shops per ``period``, an expression over the summaries' ``day``."""
    return (
        spark.read.schema("day date, shops binary")
        .parquet(path)
        .groupBy(period.alias("period"))
        .agg(F.hll_sketch_estimate(F.hll_union_agg("shops")).cast("double").alias("paying_shops"))
    )


def paying_shops_by_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Estimates for every day, month and year with a payment."""
    day, month, year = (paying_shops(spark, path, F.date_format("day", f)) for f in ("yyyy-MM-dd", "yyyy-MM", "yyyy"))
    return day.unionByName(month).unionByName(year)
