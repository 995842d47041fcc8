"""Joining a large table to one row per key when a few keys hold most rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows of a narrow table that every executor may hold a copy of.
BROADCAST_ROWS = 100_000
# Ids of 8 bytes that every executor may hold a copy of; of wider ones, fewer.
BROADCAST_IDS = 2_000_000
# Bits of a table of marked values: at least these, and at most 32 MB.
MARK_BITS = (1 << 20, 1 << 28)
# Tasks among which the rows of one key are spread when the table is larger.
SPREAD = 64


def attach(rows: DataFrame, table: DataFrame, key: str, broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``table`` (one row per ``key``, already materialised).

    NULL keys match each other. A table of at most ``broadcast_rows`` rows is
    sent to the executors. A larger one is repeated once per share of a key's
    rows, and the rows are dealt to the shares by their hash, so a key with a
    third of all rows meets its row in ``SPREAD`` tasks.
    """
    small = table.withColumnRenamed(key, "__key")
    if table.count() <= broadcast_rows:
        return rows.join(F.broadcast(small), rows[key].eqNullSafe(F.col("__key"))).drop("__key")
    dealt = rows.withColumn("__share", F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)))
    repeated = small.withColumn("__of", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return dealt.join(
        repeated, dealt[key].eqNullSafe(F.col("__key")) & (F.col("__share") == F.col("__of"))
    ).drop("__key", "__share", "__of")


def _sendable(ids: DataFrame, broadcast_ids: int) -> DataFrame:
    """``ids``, to be sent to the executors if they are few enough for their width."""
    kind = ids.schema[0].dataType
    width = len(kind) if isinstance(kind, StructType) else 1
    return F.broadcast(ids) if ids.count() * width <= broadcast_ids else ids


def keep_listed(rows: DataFrame, ids: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Rows whose key is in ``ids``: one column of that name, already materialised.

    Up to ``broadcast_ids`` ids are sent to the executors, so that ``rows`` need
    not be shuffled; more are met in a shuffled join.
    """
    (key,) = ids.columns
    return rows.join(_sendable(ids, broadcast_ids), key, "left_semi")


def without_listed(rows: DataFrame, ids: DataFrame, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Rows whose key is not in ``ids``, in the manner of :func:`keep_listed`; NULL keys stay."""
    (key,) = ids.columns
    return rows.join(_sendable(ids, broadcast_ids), key, "left_anti")


def mark_values(values: DataFrame) -> np.ndarray:
    """A table of bits, set for the low bits of each of ``values`` (one column, already materialised).

    About one in 16 other values looks marked too, and more once the table has
    its greatest size, so callers must bear values that are not listed.
    """
    bits = min(max(1 << (16 * values.count()).bit_length(), MARK_BITS[0]), MARK_BITS[1])
    low = values.select(F.col(values.columns[0]).bitwiseAND(bits - 1).alias("low"))
    words = (
        low.groupBy(F.shiftright("low", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(low & 63 as int))")).alias("set"))
        .toArrow()
    )
    table = np.zeros(bits >> 6, np.uint64)
    table[words.column("word").to_numpy()] = words.column("set").to_numpy().view(np.uint64)
    return table


def is_marked(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which of ``values`` (uint64) have their bit set in a table of :func:`mark_values`."""
    low = values & np.uint64(len(table) * 64 - 1)
    return (table[(low >> np.uint64(6)).astype(np.int64)] >> (low & np.uint64(63))) & np.uint64(1) == 1
