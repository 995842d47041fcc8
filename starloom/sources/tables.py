"""Reading the operational source tables.

Each table lives at ``<base>/<name>.parquet`` (one file or a folder of part
files). Reads use the declared schema so Catalyst prunes columns and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.sources.schemas import HISTORY_SCHEMAS, SOURCE_SCHEMAS, SOURCE_TABLES


def source_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one source table, or the history of one, with its declared schema."""
    return spark.read.schema((SOURCE_SCHEMAS | HISTORY_SCHEMAS)[name]).parquet(source_path(base, name))


def found_schemas(spark: SparkSession, base: str, name: str) -> list[StructType]:
    """The different schemas stored in the table's files (footers only, one read per file)."""
    files = spark.read.parquet(source_path(base, name)).inputFiles()
    return list({s.json(): s for s in (spark.read.parquet(f).schema for f in files)}.values())


def read_sources(
    spark: SparkSession, base: str, names: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read several source tables into a name -> DataFrame mapping."""
    return {n: read_source(spark, base, n) for n in names}


# Column that dates each row for snapshots: a row exists at a cutoff when this
# date lies before it. Tables not listed are taken in full.
SNAPSHOT_DATE_COLUMN: dict[str, str] = {
    "dist_centers": "created_date",
    "users": "created_date",
    "shops": "created_date",
    "distributor_shops": "created_date",
    "shop_orders": "order_date",
    "shop_order_transactions": "created_date",
}


def ntz_literal(value: dt.date | dt.datetime):
    """A zone-free timestamp literal (no local-time conversion on the way)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def snapshot(
    sources: Mapping[str, DataFrame],
    cutoff: dt.date | dt.datetime,
    tables: Iterable[str] | None = None,
) -> dict[str, DataFrame]:
    """The source tables as they stood at ``cutoff``.

    Rows of dated tables (``tables``, default all of ``SNAPSHOT_DATE_COLUMN``)
    are kept when their date is before the cutoff; other tables stay whole.
    The filter reaches the Parquet scan as a pushed predicate.
    """
    dated = set(SNAPSHOT_DATE_COLUMN if tables is None else tables)
    bound = ntz_literal(cutoff)
    out = {}
    for name, df in sources.items():
        col = SNAPSHOT_DATE_COLUMN.get(name)
        out[name] = df.filter(F.col(col) < bound) if (col and name in dated) else df
    return out


def as_of(current: DataFrame, history: DataFrame, instant: dt.date | dt.datetime) -> DataFrame:
    """A source table as its rows stood at ``instant``.

    An id has its replaced version with the earliest ``replaced_date`` after the
    instant (the smallest ``version_id`` among equal ones), else its current
    row. Ids deleted since then are there; ids without either are not.
    """
    later = history.filter(F.col("replaced_date") > ntz_literal(instant))
    first = F.min_by(F.struct(*current.columns), F.struct("replaced_date", "version_id"))
    then = later.groupBy("id").agg(first.alias("row")).select("row.*")
    return current.join(then.select("id"), "id", "left_anti").select(*current.columns).unionByName(then)


def read_as_of(spark: SparkSession, base: str, instant: dt.date | dt.datetime) -> dict[str, DataFrame]:
    """All source tables at ``instant``; those without a history are taken as they are now."""
    sources = read_sources(spark, base)
    for name in SOURCE_TABLES:
        if f"{name}_history" in HISTORY_SCHEMAS:
            sources[name] = as_of(sources[name], read_source(spark, base, f"{name}_history"), instant)
    return sources
