"""Sales and ordering reports over shop orders.

Orders are heavily skewed towards a few distributor shops. Aggregations are
partial (map-side) so that is harmless; ordered per-shop computations cut
each shop into range slices and per-centre rankings run in two exact phases.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import month_text, status_key
from starloom.operators.windows import previous_value, top_n_per_group
from starloom.plans.common import count_if, money_sum, ratio
from starloom.plans.warehouse import loaded_centres

Sources = Mapping[str, DataFrame]

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
# Rank accuracy of the quantile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _cancelled(c: str = "order_status"):
    return F.coalesce(status_key(c) == F.lit("cancelled"), F.lit(False))


def delivery_lead_time_by_center(s: Sources) -> DataFrame:
    """Hours from placing to delivery per centre, with negative and missing deliveries."""
    lead = F.timestamp_diff("MICROSECOND", F.col("order_date"), F.col("order_delivery_date")) / F.lit(
        float(MICROS_PER_HOUR)
    )
    o = s["shop_orders"].select("dist_center_id", "order_delivery_date", lead.alias("__lead"))
    return (
        o.groupBy("dist_center_id")
        .agg(
            F.count("order_delivery_date").alias("delivered"),
            F.avg("__lead").alias("avg_lead_hours"),
            F.min("__lead").alias("min_lead_hours"),
            F.max("__lead").alias("max_lead_hours"),
            count_if(F.col("__lead") < 0).alias("negative_leads"),
            count_if(F.col("order_delivery_date").isNull()).alias("undelivered"),
        )
        .filter(F.col("delivered") > 0)
    )


def monthly_sales_by_dist_center(s: Sources) -> DataFrame:
    """Orders, net sales, amount paid and cancellations per centre and month."""
    return s["shop_orders"].groupBy("dist_center_id", month_text("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("net_sales").alias("net_sales"),
        money_sum("amount_paid").alias("amount_paid"),
        count_if(_cancelled()).alias("cancelled_orders"),
    )


# grouping_id() of rollup(principal, distributor, centre) -> hierarchy level.
_ROLLUP_LEVEL = {0: 3, 1: 2, 3: 1, 7: 0}


def sales_rollup_by_hierarchy(s: Sources) -> DataFrame:
    """Net sales rolled up centre -> distributor -> principal -> total, over loaded centres."""
    per_centre = s["shop_orders"].groupBy("dist_center_id").agg(
        F.count(F.lit(1)).alias("__orders"), F.sum("net_sales").alias("__sales")
    )
    centres = loaded_centres(s).select(
        F.col("dist_center_id").alias("__dc"), "principal_id", "distributor_id"
    )
    j = per_centre.join(centres, per_centre["dist_center_id"] == F.col("__dc"), "inner")
    level = F.grouping_id()
    rolled = j.rollup("principal_id", "distributor_id", "dist_center_id").agg(
        F.sum("__orders").cast("long").alias("orders"),
        money_sum("__sales", zero_if_empty=False).alias("net_sales"),
        level.alias("__gid"),
    )
    mapping = F.create_map(*[x for k, v in _ROLLUP_LEVEL.items() for x in (F.lit(k), F.lit(v))])
    return rolled.select(
        mapping[F.col("__gid")].cast("int").alias("level"),
        "principal_id",
        "distributor_id",
        "dist_center_id",
        "orders",
        "net_sales",
    )


def principal_share_of_sales(s: Sources) -> DataFrame:
    """Each principal's yearly net sales and share of the year, over known centres."""
    per = s["shop_orders"].groupBy("dist_center_id", F.year("order_date").alias("order_year")).agg(
        F.sum("net_sales").alias("__sales")
    )
    dc = s["dist_centers"].select(F.col("id").alias("__dc"), "principal_id")
    p = s["principals"].select(F.col("id").alias("__p"), "principal_name")
    j = per.join(dc, per["dist_center_id"] == F.col("__dc"), "inner").join(
        p, F.col("principal_id") == F.col("__p"), "inner"
    )
    yearly = j.groupBy("principal_id", "principal_name", "order_year").agg(
        money_sum("__sales", zero_if_empty=False).alias("net_sales")
    )
    total = F.sum("net_sales").over(Window.partitionBy("order_year"))
    return yearly.select(
        "principal_id",
        "principal_name",
        F.col("order_year").cast("int"),
        "net_sales",
        ratio(F.col("net_sales"), total).alias("share"),
    )


def order_status_monthly(s: Sources) -> DataFrame:
    """Orders and net sales per normalised status and month, with the share of the month."""
    per = s["shop_orders"].groupBy(
        status_key("order_status").alias("status"), month_text("order_date").alias("order_month")
    ).agg(F.count(F.lit(1)).alias("orders"), money_sum("net_sales").alias("net_sales"))
    return per.withColumn(
        "share_of_month", ratio(F.col("orders"), F.sum("orders").over(Window.partitionBy("order_month")))
    )


def top_distributor_shops_per_center(s: Sources, n: int = 10) -> DataFrame:
    """The ``n`` distributor shops with the highest net sales in each centre."""
    pairs = (
        s["shop_orders"]
        .filter(F.col("dist_center_id").isNotNull())
        .groupBy("dist_center_id", "distributor_shop_id")
        .agg(F.count(F.lit(1)).alias("orders"), money_sum("net_sales", zero_if_empty=False).alias("net_sales"))
    )
    order = [F.col("net_sales").desc_nulls_last(), F.col("distributor_shop_id").asc_nulls_last()]
    ranked = top_n_per_group(
        pairs, ["dist_center_id"], order, n, spread=F.pmod(F.xxhash64("distributor_shop_id"), F.lit(64))
    )
    return ranked.select("dist_center_id", "rank", "distributor_shop_id", "orders", "net_sales")


def _latest_order_date(s: Sources):
    return s["shop_orders"].agg(F.max("order_date").alias("m")).collect()[0]["m"]


def distributor_shop_recency(s: Sources) -> DataFrame:
    """Recency, frequency and value of each distributor shop's ordering."""
    latest = _latest_order_date(s)
    per = s["shop_orders"].groupBy("distributor_shop_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count(F.lit(1)).alias("orders"),
        F.countDistinct(F.trunc(F.to_date("order_date"), "month")).alias("active_months"),
        money_sum("net_sales").alias("net_sales"),
    )
    latest_day = F.lit(latest.date().isoformat()).cast("date") if latest else F.lit(None).cast("date")
    return per.withColumn(
        "days_since_last", F.datediff(latest_day, F.to_date("last_order_date")).cast("int")
    )


def distributor_shop_cohorts(s: Sources) -> DataFrame:
    """Monthly retention of ordering shops by the month of their first order."""
    months = (
        s["shop_orders"]
        .select("distributor_shop_id", F.trunc(F.to_date("order_date"), "month").alias("__m"))
        .distinct()
    )
    cohort = months.groupBy("distributor_shop_id").agg(F.min("__m").alias("__cohort"))
    sizes = cohort.groupBy("__cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (
        months.join(cohort, "distributor_shop_id", "inner")
        .withColumn("month_offset", F.months_between("__m", "__cohort").cast("int"))
        .groupBy("__cohort", "month_offset")
        .agg(F.count(F.lit(1)).alias("active_shops"))
    )
    return active.join(sizes, "__cohort", "inner").select(
        F.date_format("__cohort", "yyyy-MM").alias("cohort_month"),
        "month_offset",
        "cohort_size",
        "active_shops",
        (F.col("active_shops") / F.col("cohort_size")).alias("retention"),
    )


def inactive_distributor_shops(s: Sources, days: int = 90) -> DataFrame:
    """Distributor shops with no order in the ``days`` before the latest order."""
    latest = _latest_order_date(s)
    o = s["shop_orders"]
    ds = s["distributor_shops"].select("id", "dist_center_id")
    if latest is not None:
        since = F.lit((latest - dt.timedelta(days=days)).isoformat(sep=" ")).cast("timestamp_ntz")
        recent = o.filter(F.col("order_date") >= since).select(F.col("distributor_shop_id").alias("__r"))
        ds = ds.join(recent, ds["id"] == F.col("__r"), "left_anti")
    life = o.groupBy("distributor_shop_id").agg(
        F.max("order_date").alias("last_order_date"), F.count(F.lit(1)).alias("lifetime_orders")
    )
    return ds.join(life, ds["id"] == life["distributor_shop_id"], "left").select(
        F.col("id").alias("distributor_shop_id"),
        "dist_center_id",
        "last_order_date",
        F.coalesce(F.col("lifetime_orders"), F.lit(0)).cast("long").alias("lifetime_orders"),
    )


def outstanding_receivables(s: Sources) -> DataFrame:
    """Money still owed per distributor shop on orders not cancelled."""
    o = s["shop_orders"].filter(~_cancelled())
    owed = F.col("order_amount_to_pay") - F.coalesce(F.col("amount_paid"), F.lit(0))
    o = o.select("distributor_shop_id", "order_date", owed.alias("__owed"))
    return (
        o.groupBy("distributor_shop_id")
        .agg(
            count_if(F.col("__owed") > 0).alias("open_orders"),
            money_sum("__owed", zero_if_empty=False).alias("owed"),
            F.min(F.when(F.col("__owed") > 0, F.col("order_date"))).alias("oldest_open_order"),
        )
        .filter(F.col("owed") > 0)
    )


def order_gap_days(s: Sources) -> DataFrame:
    """Days between consecutive orders of each distributor shop.

    The previous order is found inside range slices of (shop, time), with the
    last order of the shop's earlier slice carried over, so a shop with most
    of the orders is still spread over many tasks.
    """
    o = s["shop_orders"].select(
        F.col("id").alias("shop_order_id"), "distributor_shop_id", "order_date"
    )
    out = previous_value(
        o,
        ["distributor_shop_id"],
        ["order_date", "shop_order_id"],
        "order_date",
        previous_name="__prev",
        seq_name="order_seq",
    )
    gap = F.timestamp_diff("MICROSECOND", F.col("__prev"), F.col("order_date")) / F.lit(float(MICROS_PER_DAY))
    return out.select(
        "shop_order_id",
        "distributor_shop_id",
        "order_date",
        F.col("order_seq").cast("int"),
        gap.alias("gap_days"),
    )


def fact_order_enriched_view(s: Sources) -> DataFrame:
    """One wide row per order with the names of its shop, centre, distributor and principal."""
    o = s["shop_orders"]
    ds = s["distributor_shops"].select(F.col("id").alias("__ds"), F.col("shop_name").alias("distributor_shop_name"))
    dc = s["dist_centers"].select(
        F.col("id").alias("__dc"), "dist_center_name", F.col("distributor_id").alias("__d_ref"),
        F.col("principal_id").alias("__p_ref"),
    )
    d = s["distributors"].select(F.col("id").alias("__d"), "distributor_name")
    p = s["principals"].select(F.col("id").alias("__p"), "principal_name")
    sh = s["shops"].select(F.col("id").alias("__sh"), "shop_name", "shop_code")
    j = (
        o.join(ds, o["distributor_shop_id"] == F.col("__ds"), "left")
        .join(dc, o["dist_center_id"] == F.col("__dc"), "left")
        .join(d, F.col("__d_ref") == F.col("__d"), "left")
        .join(p, F.col("__p_ref") == F.col("__p"), "left")
        .join(sh, o["shop_id"] == F.col("__sh"), "left")
    )
    return j.select(
        F.col("id").alias("shop_order_id"),
        "order_date",
        "order_status",
        "net_sales",
        "order_amount_to_pay",
        "amount_paid",
        "distributor_shop_name",
        "dist_center_name",
        "distributor_name",
        "principal_name",
        "shop_name",
        "shop_code",
    )


def approx_order_value_quantiles(s: Sources) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per centre."""
    q = F.percentile_approx(F.col("net_sales").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        s["shop_orders"]
        .filter(F.col("dist_center_id").isNotNull())
        .groupBy("dist_center_id")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
        .select(
            "dist_center_id",
            "orders",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )
