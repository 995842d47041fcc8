"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task. When one delivery QR code
or one distributor shop carries a tenth (or a third) of all rows, that task
dominates the stage. ``skew_join`` always deals a key's rows to a fixed number
of shares and repeats the other, small side once per share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks among which the rows of one key are spread. The other side of the join
# is shuffled as many times over, so it should be a dimension, not a fact.
SHARES = 16


def skew_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner", shares: int = SHARES
) -> DataFrame:
    """``left.join(right, left[left_key] == right[right_key], how)``, spread over ``shares``.

    ``how`` is one of inner, left, left_semi, left_anti (joins driven by the
    left side, which is the large, skewed one). Rows with a NULL key are spread
    like any other. The result has the same rows and columns as the plain join.
    """
    # A join with the shares, not an explode: Spark estimates an exploded side at
    # the size it had before, and would broadcast one that is far too large.
    each = F.broadcast(right.sparkSession.range(shares).select(F.col("id").cast("int").alias("__of_share")))
    dealt = left.withColumn("__share", F.pmod(F.xxhash64(*left.columns), F.lit(shares)).cast("int"))
    # Copies also pack well in a shuffle, so its size is no reason to broadcast them either.
    repeated = right.crossJoin(each).hint("merge")
    on = (F.col(left_key) == F.col(right_key)) & (F.col("__share") == F.col("__of_share"))
    return dealt.join(repeated, on, how).drop("__share", "__of_share")
