"""Ordered computations per group that stay parallel when one group is huge.

A window partitioned by a hot key (one QR code with a tenth of all payments,
one distributor shop with most orders) runs in a single task, and so does a
window per (key, day) when one day is hot. These operators instead
range-partition the rows by (group, order) -- the range bounds are sampled
from the data, so a hot group or a hot day is cut into many slices -- work
inside (group, slice) partitions, and carry totals across slices through a
small per-(group, slice) table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.keys import materialize_ranged


def _sliced(df: DataFrame, group: Sequence[str], order: Sequence[str], partitions: int | None) -> DataFrame:
    """Rows pinned in range partitions of (group, order), tagged with ``__slice``."""
    pinned = materialize_ranged(df, [*group, *order], partitions)
    return pinned.withColumn("__slice", F.spark_partition_id())


def _join_offsets(rows: DataFrame, offsets: DataFrame, group: Sequence[str]) -> DataFrame:
    """Attach per-(group, slice) offsets to rows; NULL group values match each other."""
    keys = [*group, "__slice"]
    renamed = offsets.select(
        *[F.col(k).alias(f"__o_{i}") for i, k in enumerate(keys)],
        *[c for c in offsets.columns if c not in keys],
    )
    cond = None
    for i, k in enumerate(keys):
        c = rows[k].eqNullSafe(F.col(f"__o_{i}"))
        cond = c if cond is None else cond & c
    return rows.join(renamed, cond, "inner").drop(*[f"__o_{i}" for i in range(len(keys))])


def running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    total_name: str = "running_total",
    seq_name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position and a running sum of ``value`` within ``group``.

    Rows are ordered by ``order``, which must make the order total. NULL
    values count as 0. Exact: the result equals a window over the whole group.
    """
    g = [F.col(c) for c in group]
    v = F.coalesce(F.col(value), F.lit(0))
    staged = _sliced(df, group, order, partitions)
    per_slice = staged.groupBy(*group, "__slice").agg(
        F.sum(v).alias("__ssum"), F.count(F.lit(1)).alias("__scnt")
    )
    # Totals of the group's earlier slices: a window over the small
    # per-slice table (a group spans at most as many rows as partitions).
    before = Window.partitionBy(*g).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(
        *group,
        "__slice",
        F.coalesce(F.sum("__ssum").over(before), F.lit(0)).alias("__sum_before"),
        F.coalesce(F.sum("__scnt").over(before), F.lit(0)).alias("__cnt_before"),
    )
    inside = Window.partitionBy(*g, F.col("__slice")).orderBy(*[F.col(c) for c in order])
    within = staged.select(
        "*",
        F.sum(v).over(inside.rowsBetween(Window.unboundedPreceding, 0)).alias("__sum_in"),
        F.row_number().over(inside).alias("__pos"),
    )
    joined = _join_offsets(within, offsets, group)
    return joined.withColumn(total_name, F.col("__sum_before") + F.col("__sum_in")).withColumn(
        seq_name, (F.col("__cnt_before") + F.col("__pos")).cast("long")
    ).drop("__slice", "__sum_before", "__cnt_before", "__sum_in", "__pos")


def previous_value(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    previous_name: str = "previous",
    seq_name: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add the previous row's ``value`` and the 1-based position within ``group``.

    Same slicing as :func:`running_total`; the first row of a slice takes the
    last value of the group's nearest earlier slice, found with ``max_by``
    on a struct of the ordering columns.
    """
    g = [F.col(c) for c in group]
    staged = _sliced(df, group, order, partitions)
    order_key = F.struct(*[F.col(c) for c in order])
    per_slice = staged.groupBy(*group, "__slice").agg(
        F.max_by(F.col(value), order_key).alias("__slast"), F.count(F.lit(1)).alias("__scnt")
    )
    w = Window.partitionBy(*g).orderBy("__slice")
    offsets = per_slice.select(
        *group,
        "__slice",
        F.lag("__slast").over(w).alias("__prev_slice_last"),
        F.coalesce(
            F.sum("__scnt").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__cnt_before"),
    )
    inside = Window.partitionBy(*g, F.col("__slice")).orderBy(*[F.col(c) for c in order])
    within = staged.select(
        "*",
        F.lag(F.col(value)).over(inside).alias("__lag"),
        F.row_number().over(inside).alias("__pos"),
    )
    joined = _join_offsets(within, offsets, group)
    return joined.withColumn(
        previous_name,
        F.when(F.col("__pos") == 1, F.col("__prev_slice_last")).otherwise(F.col("__lag")),
    ).withColumn(seq_name, (F.col("__cnt_before") + F.col("__pos")).cast("long")).drop(
        "__slice", "__prev_slice_last", "__cnt_before", "__lag", "__pos"
    )


def running_min(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add the smallest ``value`` so far within ``group``, the row's own included.

    Same slicing as :func:`running_total`. NULL values are passed over. Rows
    equal in ``order`` may come in any order among themselves.
    """
    g = [F.col(c) for c in group]
    staged = _sliced(df, group, order, partitions)
    per_slice = staged.groupBy(*group, "__slice").agg(F.min(value).alias("__smin"))
    before = Window.partitionBy(*g).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select(*group, "__slice", F.min("__smin").over(before).alias("__min_before"))
    inside = Window.partitionBy(*g, F.col("__slice")).orderBy(*[F.col(c) for c in order])
    within = staged.withColumn("__min_in", F.min(value).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    joined = _join_offsets(within, offsets, group)
    return joined.withColumn(name, F.least("__min_before", "__min_in")).drop("__slice", "__min_before", "__min_in")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_name: str = "rank",
    spread: Column | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``n`` rows of each group under a total ``order``, ranked 1..n.

    Two phases, exact for a total order: the top ``n`` inside each
    (group, spread bucket), then the top ``n`` among those candidates. A group
    with many rows is ranked by many tasks; the second phase sees at most
    ``n * buckets`` rows per group.
    """
    g = [F.col(c) for c in group]
    if spread is None:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    first = Window.partitionBy(*g, F.col("__spread")).orderBy(*order)
    candidates = (
        df.withColumn("__spread", spread)
        .withColumn("__r", F.row_number().over(first))
        .filter(F.col("__r") <= n)
        .drop("__r", "__spread")
    )
    final = Window.partitionBy(*g).orderBy(*order)
    return candidates.withColumn(rank_name, F.row_number().over(final).cast("int")).filter(
        F.col(rank_name) <= n
    )
