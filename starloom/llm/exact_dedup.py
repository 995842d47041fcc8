"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch of
documents is reduced to one candidate per text, anti-joined against the index
(a sort-merge join in which the stored side is neither shuffled nor sorted
again) and the texts it did not hold are appended. Text never leaves the first
scan: only 32-byte digests and ids are shuffled.

Texts are equal when they are identical after lower-casing A-Z. A NULL text
counts as the empty text.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Copies of one text are spread over this many groups before they are counted,
# so that a text with a third of all rows does not land in one task.
SPREAD = 64


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of the text after lower-casing A-Z."""
    folded = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.unhex(F.sha2(folded, 256))


class DigestIndex:
    """Texts already accepted, one row each: digest, keep_id, group_size.

    ``keep_id`` is the document that stands for the text and ``group_size``
    the number of rows that held it in the batch that brought it. Opening the
    index on a folder that already holds one continues it, in any session.
    """

    def __init__(self, spark: SparkSession, table: str, path: str, buckets: int = 200):
        self.spark = spark
        self.table = table
        self.buckets = buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT, group_size BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
            f"LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, groups: DataFrame) -> None:
        """Append the rows of ``groups`` (one per digest) whose digest is not stored.

        Rerunning an interrupted call adds only what is still missing.
        """
        unseen = groups.join(self.entries().select("digest").hint("merge"), "digest", "left_anti")
        (
            unseen.select("digest", "keep_id", "group_size")
            .repartition(self.buckets, "digest")
            .write.insertInto(self.table)
        )


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id") -> DataFrame:
    """Enter ``docs`` into ``index`` and say which rows are the first of their text.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the row that
    stands for the text: the largest id of the batch, or the one stored by an
    earlier batch), ``group_size``, ``kept`` and ``text_sha256`` (lowercase
    hex). Repeated rows with the same id and text are one document and agree in
    ``kept``. An empty batch leaves the index as it is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("__id"), text_digest(F.col("text")).alias("digest"))
    # Hashed once; the passes below read ids and digests only.
    rows = rows.checkpoint(eager=True)
    # A text and its share of the copies form one key, so that no pass deals
    # rows out by text alone.
    share = F.struct("digest", F.pmod(F.xxhash64("__id"), F.lit(SPREAD)).cast("int").alias("part"))
    rows = rows.select("__id", share.alias("share"))

    parts = rows.groupBy("share").agg(F.max("__id").alias("keep_id"), F.count(F.lit(1)).alias("n"))
    groups = parts.groupBy("share.digest").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))
    index.add(groups)

    # At most SPREAD rows of a text meet its index entry; each of them then
    # meets its own share of the copies.
    found = parts.select("share", "share.digest").join(index.entries().hint("merge"), "digest")
    return rows.join(found, "share").select(
        F.col("__id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("__id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
