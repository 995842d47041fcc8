"""Building blocks shared by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions import is_paid

MONEY_SUM = "decimal(28,2)"


def paid_payments(transactions: DataFrame, *columns: str) -> DataFrame:
    """Paid transactions, one row per id.

    Rows that share an id are copies of each other (overlapping extracts), so
    any one of them stands for the payment. With ``columns``, only the id and
    those columns are kept and duplicates collapse through a hash aggregation
    on them; without, whole rows are reduced to one per id.
    """
    paid = transactions.filter(is_paid("order_status"))
    return _one_per_id(paid, columns)


def unique_payments(transactions: DataFrame, *columns: str) -> DataFrame:
    """All transactions, one row per id (see :func:`paid_payments`)."""
    return _one_per_id(transactions, columns)


def _one_per_id(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    if columns:
        return df.select("id", *[c for c in columns if c != "id"]).distinct()
    return df.dropDuplicates(["id"])


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true (NULL counts as false), as bigint."""
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def money_sum(c: str | Column, zero_if_empty: bool = True) -> Column:
    """Exact decimal(28,2) sum; 0.00 instead of NULL when nothing was summed."""
    col = F.col(c) if isinstance(c, str) else c
    s = F.sum(col)
    if zero_if_empty:
        s = F.coalesce(s, F.lit(0))
    return s.cast(MONEY_SUM)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, NULL when den is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def checks_table(rows: Sequence[tuple[str, ...]], value_cols: Sequence[str], agg_frames: list[DataFrame]) -> DataFrame:
    """Stack one-row aggregates into one row per named check.

    ``rows`` are label tuples; each frame in ``agg_frames`` is a one-row
    aggregate whose columns are named ``c0, c1, ...`` in the order of
    ``rows``; ``value_cols`` names the values each row carries.
    """
    parts = []
    i = 0
    for frame in agg_frames:
        n = len([c for c in frame.columns if c.startswith("c")]) // len(value_cols)
        structs = []
        for j in range(n):
            labels, values = rows[i + j], []
            for k, name in enumerate(value_cols):
                values.append(F.col(f"c{j * len(value_cols) + k}").alias(name))
            structs.append(F.struct(*[F.lit(x).alias(f"l{m}") for m, x in enumerate(labels)], *values))
        parts.append(frame.select(F.inline(F.array(*structs))))
        i += n
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
