"""Near-duplicate groups of documents by SuperMinHash, banding and exact verification.

The similarity of two documents is the Jaccard similarity of their sets of
five-word shingles (see :mod:`starloom.llm.shingles`). Documents with equal
sets are one candidate from the start. Signatures that agree in a whole band
bring candidates into one bucket. Small sets, whose signatures say less, also
meet in the buckets of their rarest shingles, which no two similar sets can miss.
A pair counts only after its full sets have been compared.

Links only matter for the groups they form, so each document is first compared
with the most similar of the documents that lead its buckets, which joins true
copies at a cost of one comparison each. Then only documents that are still in
different groups are compared with one another. Both passes look at sketches of
the signatures first and fetch full sets only for what these leave possible.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.lookup import attach, keep_listed, without_listed
from starloom.llm.shingles import mix64, text_shingles, text_words
from starloom.operators.components import connected_components, with_smallest
from starloom.session import ensure_checkpoint_dir

# Signature positions: a prime, so that a step of any length visits them all.
POSITIONS = 211
BAND_ROWS = 4
BANDS = POSITIONS // BAND_ROWS

# Sets of up to this many shingles are found by their rarest shingles instead.
SMALL_SET = 12

# Documents that are compared in one task; a larger bucket is cut into blocks,
# and each pair of blocks is a task's work.
BLOCK_ROWS = 1000

_LEVEL_BITS = np.uint64(8)


def signature(shingles: np.ndarray) -> np.ndarray:
    """SuperMinHash values of a non-empty set of hashed shingles.

    Each shingle visits every position once, in an order of its own, and leaves
    its rank in that order and a random fraction; a position keeps the least.
    Ranks are taken level by level, so once every position has a value no later
    level can change one. Large sets stop after a few levels.
    """
    out = np.full(POSITIONS, np.iinfo(np.uint64).max)
    start = (shingles % np.uint64(POSITIONS)).astype(np.int64)
    step = (mix64(shingles) % np.uint64(POSITIONS - 1)).astype(np.int64) + 1
    level = 0
    # levels after which few positions are still without a value
    stride = int(POSITIONS * np.log(POSITIONS) / len(shingles)) + 1
    while level < POSITIONS and out.max() == np.iinfo(np.uint64).max:
        ranks = np.arange(level, min(level + stride, POSITIONS))[:, None]
        fraction = mix64(shingles + mix64(ranks.astype(np.uint64) + np.uint64(1))) >> _LEVEL_BITS
        values = ranks.astype(np.uint64) << np.uint64(64 - 8) | fraction
        np.minimum.at(out, ((start + ranks * step) % POSITIONS).ravel(), values.ravel())
        level += stride
    return out


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of a signature; equal keys mean equal bands."""
    rows = values[: BANDS * BAND_ROWS].reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_ROWS):
        keys = mix64(keys ^ rows[:, k])
    return keys.view(np.int64)


def _signatures(largest_listed: int):
    """Size, key, bands and sketch of each text's set, and the set itself where it is no larger than that."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, sketches, small = [], [], [], [], []
            for words in text_words(batch.column(1)):
                shingles = text_shingles(words)
                values = signature(shingles) if len(shingles) else None
                sizes.append(len(shingles))
                keys.append(None if values is None else blake2b(shingles.tobytes(), digest_size=16).digest())
                bands.append(band_keys(values) if len(shingles) > SMALL_SET else None)
                # One byte per signature position is enough to pass over clearly unlike pairs.
                sketches.append(None if values is None else values.astype(np.uint8).tobytes())
                small.append(shingles.view(np.int64) if 0 < len(shingles) <= largest_listed else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketches, pa.binary()),
                    pa.array(small, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch", "small"],
            )

    return describe


_SIGNED = "doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch binary, small array<bigint>"


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [text_shingles(words).tobytes() for words in text_words(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


class _Sketches:
    """The sketches of a group's documents, and which of them may be alike."""

    def __init__(self, group: pa.Table, percent: int):
        self.side = group.column("side").to_numpy()
        self.component = group.column("component").to_numpy().copy()
        self.sizes = group.column("n_shingles").to_numpy()
        self.values = np.frombuffer(b"".join(group.column("sketch").to_pylist()), np.uint8).reshape(len(group), POSITIONS)
        self._percent = percent
        # Six standard deviations below the positions that agree at the threshold.
        share = percent / 100
        self._least = POSITIONS * share - 6 * np.sqrt(POSITIONS * share * (1 - share))

    def possible(self, i: int, band: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Documents across from ``i`` that may be linked to it, and how many positions agree.

        Documents of one component are already joined and left out, and so are
        pairs that also meet in a band before ``band``.
        """
        others = (self.side == 1) | ((self.side == 2) & (np.arange(len(self.side)) > i))
        others &= self.component != self.component[i]
        others &= 100 * np.minimum(self.sizes, self.sizes[i]) >= self._percent * np.maximum(self.sizes, self.sizes[i])
        others = np.flatnonzero(others)
        equal = self.values[others] == self.values[i]
        agree = equal.sum(axis=1)
        keep = agree >= self._least
        if band > 0:
            keep &= ~equal[:, : band * BAND_ROWS].reshape(len(others), band, BAND_ROWS).all(axis=2).any(axis=1)
        return others[keep], agree[keep]


def _likely_leaders(percent: int):
    """For documents and a leader (side 0) of their buckets: how many positions agree, if enough."""

    def compare(group: pa.Table) -> pa.Table:
        sketches, ids = _Sketches(group, percent), group.column("id").to_numpy()
        (leader,) = np.flatnonzero(sketches.side == 0)
        others, agree = sketches.possible(leader)
        leaders = np.full(len(others), ids[leader])
        return pa.table({"id": ids[others], "leader": leaders, "agree": agree.astype(np.int64)})

    return compare


def _still_open(percent: int):
    """The rows of a group that may be linked to another component in it."""

    def compare(group: pa.Table) -> pa.Table:
        sketches, band = _Sketches(group, percent), group.column("band")[0].as_py()
        needed = np.zeros(len(group), bool)
        for i in np.flatnonzero(sketches.side != 1):
            others, _ = sketches.possible(i, band)
            needed[others] = True
            needed[i] |= len(others) > 0
        kept = group.filter(pa.array(needed)).combine_chunks()
        place = dict(zip(("bucket", "i", "j"), kept.column("place").combine_chunks().flatten()))
        return pa.table(place | {c: kept.column(c) for c in ("id", "side", "component")})

    return compare


def _links_in_group(percent: int):
    """Compares the documents of a group across its two sides and returns the links that join them.

    ``side`` is 0 or 1, or 2 for a document that is on both.
    """

    def compare(group: pa.Table) -> pa.Table:
        sketches, ids = _Sketches(group, percent), group.column("id").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        component = sketches.component
        links = []
        for i in np.flatnonzero(sketches.side != 1):
            for j in sketches.possible(i)[0]:
                if component[j] == component[i]:
                    continue
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= percent * (len(sets[i]) + len(sets[j]) - shared):
                    links.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _verified(groups: DataFrame, sketches: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links inside ``groups`` (place, id, side, component) confirmed on full sets."""
    groups = groups.checkpoint(eager=True)
    wanted = groups.select(F.col("id").alias("doc_id")).distinct().checkpoint(eager=True)
    sets = keep_listed(texts, wanted).mapInArrow(_full_sets, "id bigint, shingles binary")
    return (
        groups.join(sketches, "id")
        .join(sets, "id")
        .groupBy("place")
        .applyInArrow(_links_in_group(percent), "a bigint, b bigint")
        .checkpoint(eager=True)
    )


def _rarest_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, bucket) for small sets: two of them that match have one of these in common.

    With the shingles of each set ordered from rare to common, two matching sets
    share one of their first quarter.
    """
    rows = sets.filter("small is not null").select("doc_id", "n_shingles", F.explode("small").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets")).filter("sets > 1").checkpoint(eager=True)
    # Shingles of one set only come first in its order, and lead nowhere.
    met = attach(rows, shared, "shingle")
    own = Window.partitionBy("doc_id")
    rank = F.row_number().over(own.orderBy("sets", "shingle")) + F.col("n_shingles") - F.count(F.lit(1)).over(own)
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1
    return met.withColumn("rank", rank).filter(F.col("rank") <= prefix).select("doc_id", F.xxhash64("shingle").alias("bucket"))


def group_near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are linked when their sets share at least ``percent`` percent of
    their union; groups are connected through links. Returns doc_id,
    ``n_shingles`` (size of the set), ``component_id`` (smallest doc_id of the
    group) and ``kept`` (whether it is this document), one row per row of
    ``docs``. Documents without words or text, or with a NULL id, are linked to
    nothing. An empty table gives no rows. Links of sets of up to SMALL_SET
    shingles are always found; of larger ones, a pair at exactly 75 percent is
    missed about once in fifty million, more similar ones less often.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    # A set that matches a small one may be larger by this much.
    signed = texts.mapInArrow(_signatures(SMALL_SET * 100 // percent), _SIGNED).checkpoint(eager=True)

    # One candidate per set: the smallest id that has it.
    described = signed.filter("doc_id is not null and n_shingles > 0")
    same_set = with_smallest(described.select("doc_id", "set_key"), "set_key", "doc_id", "first").checkpoint(eager=True)
    copies = same_set.select("doc_id", "first").filter("doc_id != first")
    repeated = copies.select("doc_id").distinct().checkpoint(eager=True)
    firsts = without_listed(described, repeated).dropDuplicates(["doc_id"])
    candidates = firsts.select("doc_id", F.posexplode("bands").alias("band", "bucket")).unionByName(
        _rarest_shingles(firsts, percent).withColumn("band", F.lit(0))
    )
    # Most buckets hold one document; those with more are found from the keys alone.
    shared = candidates.groupBy("bucket").count().filter("count > 1").select("bucket").checkpoint(eager=True)
    members = with_smallest(keep_listed(candidates, shared), "bucket", "doc_id", "pivot", size="rows").checkpoint(
        eager=True
    )
    sketches = signed.select(F.col("doc_id").alias("id"), "n_shingles", "sketch").dropDuplicates(["id"])

    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("doc_id"), blocks)

    def around(leaders: DataFrame) -> DataFrame:
        """Groups of documents (doc_id, pivot, block) and their leader."""
        place = F.struct("pivot", "block").alias("place")
        rows = leaders.select(place, F.col("doc_id").alias("id"), F.lit(1).alias("side")).unionByName(
            leaders.select("pivot", "block").distinct().select(place, F.col("pivot").alias("id"), F.lit(0).alias("side"))
        )
        return rows.withColumn("component", F.col("id"))

    led = members.filter("doc_id != pivot").groupBy("pivot", "doc_id").agg(F.min(block).alias("block"))
    likely = (
        around(led)
        .join(sketches, "id")
        .groupBy("place")
        .applyInArrow(_likely_leaders(percent), "id bigint, leader bigint, agree bigint")
    )
    best = likely.groupBy("id").agg(F.max_by("leader", F.struct("agree", -F.col("leader"))).alias("pivot"))
    sizes = best.groupBy("pivot").agg(F.count(F.lit(1)).alias("rows"))
    best = best.join(sizes, "pivot").withColumnRenamed("id", "doc_id").withColumn("block", block)
    links = _verified(around(best), sketches, texts, percent)

    found = connected_components(links)
    grouped = members.join(found, members["doc_id"] == found["node"], "left").select(
        "doc_id", "bucket", "band", "rows", F.coalesce("component", "doc_id").alias("component")
    )
    grouped = grouped.checkpoint(eager=True)
    mixed = (
        grouped.groupBy("bucket")
        .agg(F.min("component").alias("least"), F.max("component").alias("most"))
        .filter("least < most")
        .select("bucket")
        .checkpoint(eager=True)
    )
    # Every pair of blocks of a bucket meets once; a block also meets itself.
    pairs = (
        keep_listed(grouped, mixed)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)))
        .select(
            F.struct("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")).alias("place"),
            F.col("doc_id").alias("id"),
            F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0).otherwise(1).alias("side"),
            "component",
            "band",
        )
    )
    still_open = (
        pairs.join(sketches, "id")
        .groupBy("place")
        .applyInArrow(_still_open(percent), "bucket bigint, i bigint, j bigint, id bigint, side int, component bigint")
        .select(F.struct("bucket", "i", "j").alias("place"), "id", "side", "component")
    )
    links = links.unionByName(_verified(still_open, sketches, texts, percent))

    groups = connected_components(links.unionByName(copies.toDF("a", "b")))
    component = F.coalesce("component", "doc_id")
    return signed.join(groups, signed["doc_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
