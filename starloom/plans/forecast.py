"""How likely each distributor shop is to order again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.tables import ntz_literal

SHOP = "distributor_shop_id"
HORIZON_DAYS = 90
RECENT_DAYS = (30, 90, 180, 365)


def ordering_habits(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """Per shop with an order before ``at``: how often and how lately it ordered."""
    days = F.unix_date(F.lit(at.date())) - F.unix_date(F.to_date("order_date"))
    habits = orders.filter(F.col("order_date") < ntz_literal(at)).groupBy(SHOP).agg(
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.min(days).cast("double").alias("since_last"),
        F.max(days).cast("double").alias("since_first"),
        *[F.count_if(days <= d).cast("double").alias(f"orders_{d}") for d in RECENT_DAYS],
    )
    gap = (F.col("since_first") - F.col("since_last")) / F.greatest(F.col("orders") - 1, F.lit(1.0))
    return habits.withColumn("gap", gap).withColumn("overdue", F.col("since_last") / (gap + 1))


def reorder_forecast(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """The chance of an order in the last ``horizon_days`` of the table, from earlier orders alone.

    What shops did in the period just before that one teaches a forest of
    regression trees, whose leaves hold shares of shops that ordered. Without
    orders before that period there is nothing to learn from, and every shop gets 0.5.
    """
    orders = orders.filter(F.col(SHOP).isNotNull()).select(SHOP, "order_date")
    latest = orders.agg(F.max("order_date").alias("latest")).first()["latest"]
    if latest is None:
        return orders.select(SHOP, F.lit(0.5).alias("probability"))
    now = latest - dt.timedelta(days=horizon_days)
    before = now - dt.timedelta(days=horizon_days)
    known = orders.filter(F.col("order_date") < ntz_literal(now))
    came = known.filter(F.col("order_date") >= ntz_literal(before)).select(SHOP).distinct().withColumn("came", F.lit(1.0))
    past = ordering_habits(known, before).join(came, SHOP, "left").fillna(0.0, ["came"])
    today = ordering_habits(known, now)
    if past.isEmpty():
        return today.select(SHOP, F.lit(0.5).alias("probability"))
    vector = VectorAssembler(inputCols=[c for c in today.columns if c != SHOP], outputCol="habits")
    forest = RandomForestRegressor(
        featuresCol="habits", labelCol="came", predictionCol="share", numTrees=40, maxDepth=5, minInstancesPerNode=10, seed=7
    )
    model = forest.fit(vector.transform(past))
    share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("share")))
    return model.transform(vector.transform(today)).select(SHOP, share.alias("probability"))
