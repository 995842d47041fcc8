"""Relational databases as sources and sinks, through Spark's JDBC data source.

Reads run a query in parallel id ranges; appends check column names against
the database table first and write only ids the table lacks, so a write that
failed partway is completed by a rerun without duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.delta import new_rows
from starloom.sources.warehouse import ColumnMismatch


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``query``'s rows in ``num_partitions`` parallel ranges of ``partition_column``.

    The query is wrapped as a ``dbtable`` subquery because Spark's ``query``
    option cannot be combined with partitioning. The bounds only shape the
    ranges (the first and last are open), so every row is returned exactly
    once whatever the number of ranges. Timestamps stay zone-free.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", f"({query}) src")
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("preferTimestampNTZ", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def table_columns(spark: SparkSession, url: str, table: str, options: Mapping[str, str] | None = None) -> list[str]:
    """Column names of a database table (Spark reads only its metadata)."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().columns


def check_jdbc_columns(df: DataFrame, columns: list[str], table: str) -> None:
    """Fail, before anything is written, when the names differ (ignoring case)."""
    want = [c.lower() for c in columns]
    got = [c.lower() for c in df.columns]
    if sorted(want) != sorted(got):
        raise ColumnMismatch(
            f"{table}: rows carry {df.columns}, table has {columns}; "
            f"missing {sorted(set(want) - set(got))}, unexpected {sorted(set(got) - set(want))}"
        )


def append_new_rows(
    df: DataFrame,
    url: str,
    table: str,
    key: str,
    batch_size: int = 10_000,
    write_partitions: int | None = None,
    options: Mapping[str, str] | None = None,
) -> int:
    """Append rows of ``df`` whose ``key`` the database table lacks; return how many.

    Rows are repartitioned by ``key`` so rows sharing a key are written by the
    same task (each task commits on its own), and written in batches of
    ``batch_size``. The delta is pinned with a checkpoint before counting and
    writing, because it was computed from the table it appends to.
    """
    spark = df.sparkSession
    check_jdbc_columns(df, table_columns(spark, url, table, options), table)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    stored = reader.load().select(F.col(key))
    delta = new_rows(df, stored, key, key).checkpoint(eager=True)
    n = delta.count()
    if n:
        if write_partitions:
            delta = delta.repartition(write_partitions, F.col(key))
        writer = delta.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
        writer = writer.option("batchsize", str(batch_size))
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        writer.save()
    return n
