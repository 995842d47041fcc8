"""Which orders a shop's payments have paid off, oldest order first."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import status_key
from starloom.operators.skew import skew_join
from starloom.operators.windows import running_min, running_total
from starloom.plans.common import MONEY_SUM, paid_payments
from starloom.sources.tables import ntz_literal

SHOP = "distributor_shop_id"


def receivables_aging(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per order with an amount to pay: what is allotted to it, what is open and since when.

    All payments of a distributor shop together pay its orders by age. Negative
    payments take money back, so an order is settled by the first payment after
    which the running total never falls below what it and all earlier orders
    need. ``age_days`` counts full days up to the latest order in the table and
    is NULL for settled orders. Cancelled orders owe nothing, but money paid for
    them counts.
    """
    orders = sources["shop_orders"]
    shop_of = orders.select(F.col("id").alias("__order"), SHOP)
    payments = paid_payments(sources["shop_order_transactions"], "shop_order_id", "amount", "created_date")
    payments = payments.join(shop_of, F.col("shop_order_id") == F.col("__order")).select(SHOP, "id", "created_date", "amount")
    paid = running_total(payments, [SHOP], ["created_date", "id"], "amount", "paid", "seq")
    # From payment ``seq`` on, the running total never falls below ``floor``.
    lasting = running_min(paid.withColumn("back", -F.col("seq")), [SHOP], ["back"], "paid", "floor")

    cancelled = F.coalesce(status_key("order_status") == "cancelled", F.lit(False))
    dues = orders.filter((F.col("order_amount_to_pay") > 0) & ~cancelled).select(
        SHOP, "id", "order_date", F.col("order_amount_to_pay").alias("amount_due")
    )
    dues = running_total(dues, [SHOP], ["order_date", "id"], "amount_due", "needed", "n").drop("n")

    # Sorted from the highest amount down, the payments before a due are those
    # that cover it; the earliest of them settles it.
    level = F.lit(0).cast(MONEY_SUM)
    covering = lasting.select(
        SHOP, (level - F.col("floor")).cast(MONEY_SUM).alias("level"), F.lit(0).alias("kind"), F.struct("seq", "created_date").alias("payment")
    )
    levels = covering.unionByName(
        dues.select("*", (level - F.col("needed")).cast(MONEY_SUM).alias("level"), F.lit(1).alias("kind")),
        allowMissingColumns=True,
    )
    matched = running_min(levels, [SHOP], ["level", "kind"], "payment", "settling").filter("kind = 1")

    totals = payments.groupBy(F.col(SHOP).alias("__shop")).agg(F.sum("amount").alias("total"))
    latest = orders.agg(F.max("order_date").alias("latest")).first()["latest"]
    last = ntz_literal(latest) if latest else F.lit(None).cast("timestamp_ntz")
    left = F.coalesce("total", F.lit(0)) - (F.col("needed") - F.col("amount_due"))
    allotted = F.greatest(F.lit(0), F.least("amount_due", left)).cast("decimal(18,2)")
    out = skew_join(matched, totals, SHOP, "__shop", "left").withColumn("allotted", allotted)
    is_open = F.col("allotted") < F.col("amount_due")
    return out.select(
        F.col("id").alias("shop_order_id"),
        SHOP,
        "amount_due",
        "allotted",
        (F.col("amount_due") - F.col("allotted")).cast("decimal(18,2)").alias("open_amount"),
        F.when(~is_open, F.col("settling.created_date")).alias("settled_at"),
        F.when(is_open, F.extract(F.lit("DAY"), last - F.col("order_date"))).cast("int").alias("age_days"),
    )
