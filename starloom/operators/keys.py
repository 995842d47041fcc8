"""Surrogate keys, key lookups and key repairs for an insert-only warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# record's position inside the partition below it.
_ROW_BITS = 33


def materialize_ranged(
    df: DataFrame, order_by: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` by ``order_by``, sort each partition and checkpoint it.

    The result is pinned (reliable checkpoint under ``spark.checkpoint.dir``):
    later passes see exactly the same rows in the same partitions and order,
    even after the inputs change (for example after appending to a target the
    delta was computed from) or an executor is lost.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = [F.col(c) for c in order_by]
    # A hash of the whole row breaks ties between rows sharing the ordering
    # columns, so numbering never depends on arrival order.
    tiebreak = F.xxhash64(*[F.col(c) for c in df.columns]).alias("__tiebreak")
    range_cols = [*order_cols, F.col("__tiebreak")]
    staged = df.select("*", tiebreak)
    # Without an explicit count, adaptive execution merges adjacent small
    # ranges, so a small delta is not spread over thousands of tiny files.
    if partitions is None:
        staged = staged.repartitionByRange(*range_cols)
    else:
        staged = staged.repartitionByRange(partitions, *range_cols)
    ranged = staged.sortWithinPartitions(*range_cols).drop("__tiebreak")
    return ranged.checkpoint(eager=True)


def partition_counts(pinned: DataFrame) -> list[int]:
    """Row count of each partition of a checkpointed frame, by partition index.

    Returns one small number per partition; the partition count is the bound
    on what reaches the driver.
    """
    rows = pinned.groupBy(F.spark_partition_id().alias("p")).count().collect()
    if not rows:
        return []
    counts = [0] * (max(r["p"] for r in rows) + 1)
    for r in rows:
        counts[r["p"]] = r["count"]
    return counts


def assign_surrogate_keys(
    pinned: DataFrame, key_name: str, base: int, counts: Sequence[int]
) -> DataFrame:
    """Number the rows of a range-partitioned, checkpointed frame from ``base + 1``.

    ``pinned`` comes from :func:`materialize_ranged`, ``counts`` from
    :func:`partition_counts`. The key of a row is ``base`` plus the rows in
    earlier partitions plus its position in its own partition, which equals
    its rank in the ordering columns. Rows never move to a single partition
    and no window is needed; keys do not depend on how many executors run.
    """
    offsets, running = [], 0
    for c in counts:
        offsets.append(running)
        running += c
    pid = F.spark_partition_id()
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), pid + 1) if offsets else F.lit(0)
    position = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _ROW_BITS)
    key = (F.lit(base).cast("long") + offset + position + F.lit(1)).alias(key_name)
    return pinned.select(key, "*")


def max_key(df: DataFrame, key: str) -> int:
    """Largest stored key, 0 for an empty table. Reads one column."""
    value = df.agg(F.max(F.col(key)).alias("m")).collect()[0]["m"]
    return int(value) if value is not None else 0


def lookup_keys(
    df: DataFrame,
    dim: DataFrame,
    on: tuple[str, str],
    columns: Sequence[str] | dict[str, str],
    required: bool = False,
) -> DataFrame:
    """Swap a natural key for warehouse columns from a dimension.

    ``on`` is (column of ``df``, natural key column of ``dim``). ``columns``
    names the dimension columns to bring (a dict renames them). An optional
    lookup (``required=False``) keeps unmatched rows with NULLs; a required one
    drops them, so they wait for a later run. Give a dimension that grows with
    the business ``hint("merge")``: by its compressed files it looks small enough
    to broadcast long after it is not.
    """
    left_col, dim_col = on
    mapping = dict(columns) if isinstance(columns, dict) else {c: c for c in columns}
    right = dim.select(
        F.col(dim_col).alias("__lookup_key"), *[F.col(s).alias(t) for s, t in mapping.items()]
    )
    joined = df.join(right, F.col(left_col) == F.col("__lookup_key"), "inner" if required else "left")
    return joined.drop("__lookup_key")


class ConflictingKeys(RuntimeError):
    """A stored row resolves to more than one new key."""


def stale_keys(
    stored: DataFrame,
    resolved: DataFrame,
    on: str,
    column: str,
) -> DataFrame:
    """Rows of ``stored`` whose ``column`` is NULL or differs from ``resolved``.

    ``resolved`` holds (``on``, ``column``) pairs; rows without a resolved
    value are never touched, so a key is never cleared. Returns ``on``, the
    previous value and the new value.
    """
    r = resolved.select(F.col(on).alias("__on"), F.col(column).alias("__new"))
    joined = stored.select(on, column).join(r, F.col(on) == F.col("__on"), "inner")
    return joined.filter(F.col("__new").isNotNull() & ~F.col(column).eqNullSafe(F.col("__new"))).select(
        F.col(on), F.col(column).alias("previous"), F.col("__new").alias("current")
    )


def check_single_resolution(resolved: DataFrame, on: str, column: str) -> None:
    """Raise when any ``on`` value resolves to two different ``column`` values."""
    bad = (
        resolved.filter(F.col(column).isNotNull())
        .groupBy(on)
        .agg(F.countDistinct(column).alias("n"))
        .filter(F.col("n") > 1)
        .limit(5)
        .collect()
    )
    if bad:
        raise ConflictingKeys(f"{[r[on] for r in bad]} resolve to several values of {column}")


def repair_keys(stored: DataFrame, changes: DataFrame, on: str, column: str) -> DataFrame:
    """``stored`` with ``column`` replaced by ``changes.current`` where a change exists.

    Every other column and every unchanged row stays as it was.
    """
    c = changes.select(F.col(on).alias("__on"), F.col("current").alias("__new")).hint("merge")
    cols: list[Column] = [
        F.coalesce(F.col("__new"), F.col(name)).alias(name) if name == column else F.col(name)
        for name in stored.columns
    ]
    return stored.join(c, F.col(on) == F.col("__on"), "left").select(*cols)

