"""Finding rows a target has not seen yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def new_rows(source: DataFrame, target: DataFrame, source_key: str, target_key: str) -> DataFrame:
    """Rows of ``source`` whose key matches no key of ``target``.

    A ``left_anti`` join on the key column only, so the target scan reads one
    column. Like ``NOT EXISTS`` (and unlike ``NOT IN``): a NULL target key
    excludes nothing, a NULL source key is always new, and duplicates inside
    ``source`` all come through.

    The keys are always shuffled. Spark knows a stored table by its compressed
    files, and ids pack so well that it would gather millions of them on the
    driver to broadcast them.
    """
    keys = target.select(F.col(target_key).alias("__target_key")).hint("merge")
    return source.join(keys, F.col(source_key) == F.col("__target_key"), "left_anti")
