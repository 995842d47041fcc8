"""Connected components of a graph held as a table of edges.

Two steps alternate: every node points its larger neighbours at the smallest
node next to it, then every node points its smaller neighbours at the smallest
of them. Chains of any length and any numbering shrink to stars around their
smallest node in logarithmically many rounds. Every round is checkpointed under
``spark.checkpoint.dir`` to cut lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Neighbours of one node are dealt to this many groups, so that a node with a
# third of all edges does not land in one task.
SPREAD = 64
# Up to this many edges, every executor may hold the smallest neighbour of each node.
BROADCAST_EDGES = 1_000_000


def with_smallest(df: DataFrame, key: str, value: str, name: str, size: str | None = None) -> DataFrame:
    """``df`` with the smallest ``value`` of each ``key`` in a column ``name``.

    ``size`` names a further column for the number of rows of the key. A key's
    rows are spread by their value; rows with a NULL key are dropped.
    """
    share = F.struct(F.col(key), F.pmod(F.xxhash64(value), F.lit(SPREAD)).alias("part"))
    rows = df.filter(F.col(key).isNotNull()).withColumn("__share", share)
    parts = rows.groupBy("__share").agg(F.min(value).alias("__least"), F.count(F.lit(1)).alias("__rows"))
    facts = [F.min("__least").alias(name)] + ([F.sum("__rows").alias(size)] if size else [])
    least = parts.groupBy(F.col(f"__share.{key}").alias("__key")).agg(*facts)
    found = parts.select("__share", F.col(f"__share.{key}").alias("__key")).join(least, "__key").drop("__key")
    return rows.join(found, "__share").drop("__share")


def _least_neighbour(links: DataFrame, few: bool) -> DataFrame:
    """``links`` (node, next) with the smallest ``next`` of each node as ``least``.

    A few links are met by a copy of those in every task, which saves shuffles.
    """
    if not few:
        return with_smallest(links, "node", "next", "least")
    least = links.groupBy("node").agg(F.min("next").alias("least"))
    return links.join(F.broadcast(least), "node")


def _point_larger(edges: DataFrame, few: bool) -> DataFrame:
    """Each node's larger neighbours point at the smallest node next to it, or at itself."""
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    found = _least_neighbour(both.toDF("node", "next"), few)
    return found.filter(F.col("next") > F.col("node")).select(
        F.col("next").alias("high"), F.least("node", "least").alias("low")
    )


def _point_smaller(edges: DataFrame, few: bool) -> DataFrame:
    """Each node and its smaller neighbours point at the smallest of them."""
    found = _least_neighbour(edges.toDF("node", "next"), few)
    return found.select(
        F.explode(F.array(F.struct(F.col("node").alias("high"), F.col("least").alias("low")),
                          F.struct(F.col("next").alias("high"), F.col("least").alias("low")))).alias("e")
    ).select("e.*")


def _tidy(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node points at two others, or at one that points on."""
    ends = edges.select(
        F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("points")),
                          F.struct(F.col("low").alias("node"), F.lit(0).alias("points")))).alias("e")
    ).select("e.*")
    points = ends.groupBy("node").agg(F.sum("points").alias("out"), F.min("points").alias("ends"))
    return not points.filter("out > 1 or (out = 1 and ends = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node that ``edges`` link to another one.

    ``edges`` has two columns of comparable ids, in any order and with any
    repeats. ``component`` is the smallest id that can be reached. Rows with a
    NULL and links of a node to itself are ignored; without links the result is
    empty.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    linked = edges.filter(a.isNotNull() & b.isNotNull())
    stars = _tidy(linked.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))).checkpoint(eager=True)
    while _unsettled(stars):
        few = stars.count() <= BROADCAST_EDGES
        stars = _tidy(_point_smaller(_tidy(_point_larger(stars, few)), few)).checkpoint(eager=True)
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )


def connected_groups(df: DataFrame, id_col: str, link_values: Sequence[tuple[str, Column]]) -> DataFrame:
    """Return (``id_col``, group_id) with group_id the smallest id of its group.

    ``link_values`` are (tag, expression) pairs; rows whose expressions are
    equal and not NULL are linked (values of different tags never link). A
    value shared by many rows links each of them to the smallest one, so it
    costs one edge per row and never a pair of rows.
    """
    edges = None
    for tag, expr in link_values:
        held = df.select(F.col(id_col).alias("node"), F.concat(F.lit(tag + ":"), expr).alias("value"))
        e = with_smallest(held.distinct(), "value", "node", "least").select("node", "least")
        edges = e if edges is None else edges.unionByName(e)
    groups = connected_components(edges).withColumnRenamed("node", "__node")
    return (
        df.select(id_col)
        .distinct()
        .join(groups, F.col(id_col) == F.col("__node"), "left")
        .select(id_col, F.coalesce("component", id_col).alias("group_id"))
    )
