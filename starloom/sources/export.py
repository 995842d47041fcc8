"""Publishing tables as partitioned folders for downstream tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def publish_partitioned(df: DataFrame, path: str, partition_col: str, order_col: str) -> None:
    """Write ``df`` under ``path/<partition_col>=<value>/``, replacing only the
    partitions present in ``df`` (dynamic partition overwrite).

    Rows are range-partitioned by ``order_col`` first, so each task writes a
    contiguous slice into one or two partition folders and a large partition
    is still written by many tasks.
    """
    (
        df.repartitionByRange(order_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def read_partitioned(spark, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned folder back with a declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)
