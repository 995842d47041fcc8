"""Insert-only incremental loading (append unseen keys, report rows written)."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.operators.keys import (
    assign_surrogate_keys,
    materialize_ranged,
    max_key,
    partition_counts,
)
from starloom.session import ensure_checkpoint_dir
from starloom.sources.warehouse import Warehouse


# Appends aim at files of about this many rows: small increments do not
# scatter one tiny file per shuffle partition over the warehouse.
DEFAULT_ROWS_PER_FILE = 2_000_000


def _sized(df: DataFrame, rows: int, rows_per_file: int) -> DataFrame:
    """Merge adjacent partitions (no shuffle) so files hold about ``rows_per_file`` rows."""
    # coalesce never adds partitions, so a large delta keeps its own layout
    return df.coalesce(max(1, math.ceil(rows / rows_per_file)))


@dataclass(frozen=True)
class LoadResult:
    table: str
    rows_written: int


def incremental_load(
    warehouse: Warehouse,
    table: str,
    delta: DataFrame,
    natural_key: str,
    surrogate_key: str | None = None,
    rows_per_file: int = DEFAULT_ROWS_PER_FILE,
) -> LoadResult:
    """Append ``delta`` (rows already filtered to unseen keys) to ``table``.

    The delta is pinned with a reliable checkpoint before it is counted,
    numbered and written: it was computed from the target, so re-evaluating it
    after the append would give different rows. An empty delta writes no
    files. With ``surrogate_key``, new rows get keys above the largest stored
    key, ranked by ``natural_key``; stored keys never change.
    """
    ensure_checkpoint_dir(delta.sparkSession)
    columns = warehouse.schemas[table].names
    if surrogate_key is None:
        # The row count is observed while the checkpoint is written, so the
        # pinned rows are not read a second time just to count them.
        observed = Observation("delta")
        pinned = delta.observe(observed, F.count(F.lit(1)).alias("rows")).checkpoint(eager=True)
        n = int(observed.get["rows"])
        if n:
            warehouse.append(table, _sized(pinned.select(*columns), n, rows_per_file))
        return LoadResult(table, n)
    # Pin the delta range-partitioned by natural key; the per-partition
    # counts give both the row count and each partition's key offset.
    ranged = materialize_ranged(delta, [natural_key])
    counts = partition_counts(ranged)
    n = sum(counts)
    if n:
        base = max_key(warehouse.read(table), surrogate_key)
        keyed = assign_surrogate_keys(ranged, surrogate_key, base, counts)
        warehouse.append(table, _sized(keyed.select(*columns), n, rows_per_file))
    return LoadResult(table, n)
