"""A tamper-evident manifest: every row can prove that it belongs to one root digest.

Rows are the leaves of a binary hash tree per group, and the groups' roots are
the leaves of a last tree. A witness holds what a leaf needs to find the root
again: its sibling on every level.

Witnesses grow while leaves are appended in order. A completed subtree is kept
open until its neighbour is complete too; then each gives its digest to the
witnesses of the other's leaves. Aligned blocks of leaves are worked off this way
side by side, and the blocks' digests are then appended to the tree above in the
same manner, until one digest is left.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.lookup import attach
from starloom.operators.keys import assign_surrogate_keys, materialize_ranged, partition_counts
from starloom.session import ensure_checkpoint_dir

# Leaves that one group of a task appends: a power of two, so blocks are subtrees.
BLOCK_LEVELS = 8
BLOCK = 1 << BLOCK_LEVELS


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 (binary) of a row's values.

    A value is written as its length in UTF-8 bytes, a colon and its text, NULL
    as a hyphen, so no two different rows are written alike.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def joined_digest(*nodes: bytes) -> bytes:
    """The digest above ``nodes``: SHA-256 of their hexadecimal texts."""
    return sha256(b"".join(n.hex().encode() for n in nodes)).digest()


class OpenSubtrees:
    """Appends leaves in order and keeps every leaf's witness as far as it is known."""

    def __init__(self, leaves: int, levels: int):
        self.siblings = np.zeros((levels, leaves), "S32")
        self.known = np.zeros((levels, leaves), bool)
        self._leaves = 0
        self._open: list[tuple[int, int, bytes]] = []  # level, first leaf, digest

    def append(self, leaf: bytes) -> None:
        level, first, digest = 0, self._leaves, leaf
        self._leaves += 1
        while self._open and self._open[-1][0] == level:
            _, left, before = self._open.pop()
            self._meet(level, slice(left, first), digest)
            self._meet(level, slice(first, self._leaves), before)
            level, first, digest = level + 1, left, joined_digest(before, digest)
        self._open.append((level, first, digest))

    def close(self, levels: int) -> bytes:
        """The digest ``levels`` above the leaves; subtrees without a neighbour rise alone."""
        level, first, digest = self._open.pop()
        while level < levels:
            if self._open and self._open[-1][0] == level:
                _, left, before = self._open.pop()
                self._meet(level, slice(left, first), digest)
                self._meet(level, slice(first, self._leaves), before)
                first, digest = left, joined_digest(before, digest)
            else:
                digest = joined_digest(digest)
            level += 1
        return digest

    def _meet(self, level: int, leaves: slice, sibling: bytes) -> None:
        self.siblings[level, leaves] = sibling
        self.known[level, leaves] = True


def levels_above(leaves: int) -> int:
    """Levels between ``leaves`` nodes and their single root."""
    return (leaves - 1).bit_length()


def _append_blocks(block_levels: int):
    """Appends the leaves of one block and gives each its witness up to the block's own root."""

    def append(group: pa.Table) -> pa.Table:
        group = group.take(pa.array(np.argsort(group.column("position").to_numpy())))
        levels = min(block_levels, levels_above(group.column("size")[0].as_py()))
        trees = OpenSubtrees(len(group), levels)
        for node in group.column("node").to_pylist():
            trees.append(node)
        top = trees.close(levels)
        # A digest may end in zero bytes, which the array type drops.
        witnesses = [
            [s.ljust(32, b"\0") if k else None for s, k in zip(siblings, known)]
            for siblings, known in zip(trees.siblings.T.tolist(), trees.known.T.tolist())
        ]
        return group.append_column("siblings", pa.array(witnesses, pa.list_(pa.binary()))).append_column(
            "top", pa.array([top] * len(group), pa.binary())
        )

    return append


def with_witnesses(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``siblings`` (one per level, NULL where a node stood alone) and ``top``, its tree's root.

    Columns: ``tree``, ``position`` (from 0, without gaps), ``size`` (nodes of the
    tree), ``node`` (digest) and others, which are returned as they are.
    """
    block = F.struct("tree", F.shiftright("position", BLOCK_LEVELS).alias("block"))
    schema = nodes.schema.simpleString()[len("struct<") : -1]
    placed = (
        nodes.groupBy(block.alias("at"))
        .applyInArrow(_append_blocks(BLOCK_LEVELS), f"{schema},siblings:array<binary>,top:binary")
        .checkpoint(eager=True)
    )
    tops = placed.filter(F.col("size") > BLOCK).filter(F.col("position") % BLOCK == 0)
    if tops.isEmpty():
        return placed
    above = with_witnesses(
        tops.select(
            "tree",
            F.shiftright("position", BLOCK_LEVELS).alias("position"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("top").alias("node"),
        )
    ).select(F.struct("tree", F.col("position").alias("block")).alias("at"), F.struct("siblings", "top").alias("above"))
    higher = attach(placed.filter(F.col("size") > BLOCK).withColumn("at", block), above.checkpoint(eager=True), "at")
    return placed.filter(F.col("size") <= BLOCK).unionByName(
        higher.withColumn("siblings", F.concat("siblings", "above.siblings")).withColumn("top", F.col("above.top")).select(
            *placed.columns
        )
    )


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """``rows`` with their rank from 0 in ``order``."""
    pinned = materialize_ranged(rows, order)
    return assign_surrogate_keys(pinned, name, -1, partition_counts(pinned))


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str) -> DataFrame:
    """``rows`` with ``subroot`` (their group's), ``root`` and the ``witness`` of their ``leaf``.

    Within a group, leaves ascend by ``order``, NULL first and equal ones by
    digest; groups ascend too, NULL first. ``witness`` lists the siblings (NULL on
    levels where the node stood alone) and whether each stands to the ``left``.
    All rows count, repeated ones too. An empty table gives no rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    held = rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), F.col(leaf).alias("node"))
    leaves = _numbered(held, ["group", "order", "node"], "rank").checkpoint(eager=True)
    groups = leaves.groupBy("group").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = _numbered(groups, ["group"], "tree").checkpoint(eager=True)
    nodes = attach(leaves, groups, "group").select(
        "tree", (F.col("rank") - F.col("first")).alias("position"), "size", "node", "rank"
    )
    inner = with_witnesses(nodes)

    subroots = inner.filter("position = 0").select("tree", F.col("top").alias("node"))
    n = groups.count()
    outer = with_witnesses(
        subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("position"), F.lit(n).cast("bigint").alias("size"), "node")
    ).select(F.col("position").alias("tree"), F.struct("siblings", "top").alias("outer"))
    whole = attach(inner, outer.checkpoint(eager=True), "tree", broadcast_rows=BLOCK)

    def sides(siblings: Column, position: str) -> Column:
        def entry(sibling: Column, level: Column) -> Column:
            right = F.pmod(F.floor(F.col(position) / F.pow(F.lit(2.0), level)), F.lit(2)) == 1
            return F.struct(sibling.alias("sibling"), right.alias("left"))

        return F.transform(siblings, entry)

    # The rows themselves stay out of the Python workers, whatever columns they have.
    return whole.join(leaves.select("rank", "row"), "rank").select(
        "row.*",
        F.col("top").alias("subroot"),
        F.col("outer.top").alias("root"),
        F.concat(sides(F.col("siblings"), "position"), sides(F.col("outer.siblings"), "tree")).alias("witness"),
    )


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def folded(leaf: str | Column, witness: str | Column = "witness") -> Column:
    """The root that ``leaf`` and its ``witness`` lead to; the manifest's only if nothing was changed."""

    def up(node: Column, step: Column) -> Column:
        sibling = F.coalesce(_hex(step["sibling"]), F.lit(""))
        pair = F.when(step["left"], F.concat(sibling, node)).otherwise(F.concat(node, sibling))
        return F.sha2(pair, 256)

    witness = F.col(witness) if isinstance(witness, str) else witness
    return F.unhex(F.aggregate(witness, _hex(F.col(leaf) if isinstance(leaf, str) else leaf), up))


def witness_digest(witness: str = "witness") -> Column:
    """SHA-256 over the siblings of a witness, from the leaf up."""
    return F.unhex(F.sha2(F.array_join(F.transform(witness, lambda s: _hex(s["sibling"])), ""), 256))
