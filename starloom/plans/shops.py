"""Shop and sales-officer reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import full_name, loose_text, month_text, text_key
from starloom.operators.components import connected_groups
from starloom.plans.common import count_if, ratio
from starloom.plans.warehouse import SALES_OFFICER_ROLE, shops_with_signup
from starloom.sources.tables import ntz_literal

Sources = Mapping[str, DataFrame]


def shop_signup_rate_by_area(s: Sources) -> DataFrame:
    """Share of shops per area whose owner signed up as an app user."""
    return (
        shops_with_signup(s)
        .groupBy(loose_text("area").alias("area"))
        .agg(F.count(F.lit(1)).alias("shops"), count_if(F.col("sign_up") == "Yes").alias("signed_up"))
        .withColumn("signup_rate", ratio(F.col("signed_up"), F.col("shops")))
    )


def rso_induction_monthly(s: Sources, role_id: int = SALES_OFFICER_ROLE) -> DataFrame:
    """Shops and distributor shops inducted per officer and month."""
    shops = s["shops"].select(
        F.col("rso_id"), month_text("created_date").alias("induction_month"),
        F.lit(1).alias("__s"), F.lit(0).alias("__d"),
    )
    dshops = s["distributor_shops"].select(
        F.col("induction_rso_id").alias("rso_id"), month_text("created_date").alias("induction_month"),
        F.lit(0).alias("__s"), F.lit(1).alias("__d"),
    )
    counts = shops.unionByName(dshops).groupBy("rso_id", "induction_month").agg(
        F.sum("__s").cast("long").alias("shops"), F.sum("__d").cast("long").alias("distributor_shops")
    )
    holders = (
        s["user_roles"]
        .filter(F.col("role_id") == F.lit(role_id).cast("int"))
        .select(F.col("user_id").alias("__holder"))
        .distinct()
    )
    return counts.join(holders, counts["rso_id"] == F.col("__holder"), "left").select(
        "rso_id",
        "induction_month",
        "shops",
        "distributor_shops",
        F.col("__holder").isNotNull().alias("has_role"),
    )


def shop_owner_groups(s: Sources) -> DataFrame:
    """Shops grouped through shared shop codes or owners' national ids, transitively."""
    shops = s["shops"].select("id", "shop_code", "national_id")
    groups = connected_groups(
        shops, "id", [("code", text_key("shop_code")), ("nid", text_key("national_id"))]
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "group_id", "inner").select(
        F.col("id").alias("shop_id"), "group_id", "group_size"
    )


def officer_retention(s: Sources, after_days: int = 180, window_days: int = 90) -> DataFrame:
    """Per officer and quarter of induction, the share of shops still ordering ``after_days`` later.

    A shop counts as ordering with an order in the ``window_days`` up to that
    time. Shops whose time lies after the latest order are not judged yet.
    """
    latest = s["shop_orders"].agg(F.max("order_date").alias("latest")).first()["latest"]
    last = ntz_literal(latest) if latest else F.lit(None).cast("timestamp_ntz")
    due = F.col("created_date") + F.make_dt_interval(days=F.lit(after_days))
    shops = s["shops"].filter(F.col("rso_id").isNotNull()).select("id", "rso_id", "created_date", due.alias("due"))
    judged = shops.filter(F.col("due") <= last).select(F.col("id").alias("retained_id"), "due")
    orders = s["shop_orders"].filter(F.col("shop_id").isNotNull()).select("shop_id", "order_date")
    in_time = F.col("order_date").between(F.col("due") - F.make_dt_interval(days=F.lit(window_days)), F.col("due"))
    retained = orders.join(judged, (F.col("shop_id") == F.col("retained_id")) & in_time).select("retained_id").distinct()
    counts = (
        shops.join(retained, F.col("id") == F.col("retained_id"), "left")
        .groupBy("rso_id", F.concat(F.year("created_date"), F.lit("-Q"), F.quarter("created_date")).alias("induction_quarter"))
        .agg(
            F.count(F.lit(1)).alias("inducted_shops"),
            count_if(F.col("due") <= last).alias("judged_shops"),
            F.count("retained_id").alias("retained_shops"),
        )
    )
    names = s["users"].select(F.col("id").alias("__user"), full_name("first_name", "last_name").alias("rso_name"))
    return counts.join(names, F.col("rso_id") == F.col("__user"), "left").select(
        "rso_id", "induction_quarter", "rso_name", "inducted_shops", "judged_shops", "retained_shops",
        ratio(F.col("retained_shops"), F.col("judged_shops")).alias("retention"),
    )
