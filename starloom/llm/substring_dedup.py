"""Removing long byte strings that occur more than once in the corpus.

Every byte covered by a string of ``length`` bytes that also starts anywhere
else is removed. Sorting all suffixes would show such strings, but most never
need to be looked at. As in induced sorting, only sampled positions are compared
across the corpus, and the others follow from them.

The sampled positions are anchors: among the half-length strings inside a
window of ``length`` bytes, the one with the least hash. Equal windows have equal
anchors, so a window whose anchor occurs once is unique. Neighbouring windows
share an anchor and form a stretch. A stretch with an equal copy is repeated as
a whole. Where an anchor stands in different surroundings, its windows are
compared in blocks. A block with an equal copy is repeated as a whole. Single
windows are compared only between different blocks whose windows have the same
bytes in common, which happens where a repeated passage begins or ends.

Strings count as equal when two independent 64-bit hashes of them are.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from starloom.llm.lookup import is_marked, keep_listed, mark_values, without_listed
from starloom.llm.shingles import mix64, running_hash, text_bytes, text_steps
from starloom.session import ensure_checkpoint_dir, scratch_path

# Windows of a long text that are looked at together, at about 100 bytes each.
STEP_WINDOWS = 1 << 20
# Random values of the 256 bytes for the second hash.
_CHECK_VALUES = mix64(np.arange(256, dtype=np.uint64) + np.uint64(1 << 32))


def _least_inside(hashes: np.ndarray, span: int) -> np.ndarray:
    """The least of every ``span`` neighbouring values."""
    filled = np.concatenate([hashes, np.full(-len(hashes) % span, np.iinfo(np.uint64).max)]).reshape(-1, span)
    ahead = np.minimum.accumulate(filled, axis=1).ravel()
    behind = np.minimum.accumulate(filled[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(hashes) - span + 1], ahead[span - 1 : len(hashes)])


class Stretches(NamedTuple):
    """Stretches of some adjacent texts, in order.

    ``places`` are positions of anchors, by value and then position, and
    ``values`` what stands there.
    """

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    again: np.ndarray
    places: np.ndarray
    values: np.ndarray


def stretches(data: np.ndarray, bounds: np.ndarray, length: int) -> Stretches:
    """Runs of windows with one anchor in the texts between ``bounds``; no window spans two texts.

    ``again`` marks anchors that may occur twice within one stretch.
    """
    half = length // 2
    parts = running_hash(data)(None, half)
    anchor = _least_inside(parts, length - half + 1)
    inside = np.ones(len(anchor) + 2, bool)  # with one place before and one after
    inside[[0, -1]] = False
    for end in bounds[1:-1]:
        inside[max(1, end - length + 2) : end + 1] = False
    new = np.ones(len(anchor) + 1, bool)
    np.not_equal(anchor[1:], anchor[:-1], out=new[1:-1])
    start = np.flatnonzero(inside[1:-1] & (new[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (new[1:] | ~inside[2:]))
    anchors = anchor[start]
    marked = np.zeros(1 << 16, bool)
    marked[(anchors & np.uint64(0xFFFF)).astype(np.int64)] = True
    places = np.flatnonzero(marked[(parts & np.uint64(0xFFFF)).astype(np.int64)])
    places = places[np.argsort(parts[places], kind="stable")]
    values = parts[places]
    # Two occurrences in one stretch have a third between them or lie this close.
    close = (values[1:] == values[:-1]) & (places[1:] - places[:-1] <= length)
    again = np.isin(anchors, values[1:][close]) if close.any() else np.zeros(len(start), bool)
    return Stretches(start, last - start + 1, anchors, again, places, values)


def _steps(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Texts some at a time, and very long ones in parts: first text, offset in it, bytes and bounds.

    Every window of ``length`` bytes of a text lies in exactly one step.
    """
    data, bounds = text_bytes(texts)
    for i, j in text_steps(bounds):
        begin, end = int(bounds[i]), int(bounds[j])
        if j > i + 1:
            if end - begin >= length:
                yield i, 0, data[begin:end], bounds[i : j + 1] - begin
            continue
        for at in range(begin, end - length + 1, STEP_WINDOWS):
            part = data[at : min(end, at + STEP_WINDOWS + length - 1)]
            yield i, at - begin, part, np.array([0, len(part)])


def _anchors(length: int):
    """Each anchor and how often it occurs, counted per step."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, bounds in _steps(batch.column(1), length):
                found = stretches(data, bounds, length)
                anchors, n = np.unique(np.concatenate([found.anchor, found.anchor[found.again]]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(anchors.view(np.int64)), pa.array(n > 1)], ["anchor", "more"])

    return describe, "anchor bigint, more boolean"


def _pair(one: np.ndarray, other: np.ndarray, names: tuple[str, str]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(one.view(np.int64)), pa.array(other.view(np.int64))], names)


def _contents(length: int, repeated):
    """The stretches whose anchor is marked in ``repeated``, with hashes of their bytes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, offset, data, bounds in _steps(batch.column(1), length):
                found = stretches(data, bounds, length)
                pick = is_marked(repeated.value, found.anchor)
                if not pick.any():
                    continue
                start, count = found.start[pick], found.count[pick]
                text = np.searchsorted(bounds, start, "right") - 1
                size = count - 1 + length
                one, other = (
                    mix64(piece(start, size) ^ count.astype(np.uint64))
                    for piece in (running_hash(data), running_hash(data, _CHECK_VALUES))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[first + text]),
                        pa.array(start - bounds[text] + offset),
                        pa.array(count),
                        pa.array(found.anchor[pick].view(np.int64)),
                        _pair(one, other, ("one", "other")),
                        pa.array(found.again[pick]),
                    ],
                    ["row", "start", "count", "anchor", "content", "again"],
                )

    return describe, "row bigint, start bigint, count bigint, anchor bigint, content struct<one:bigint,other:bigint>, again boolean"


def _blocks(length: int, wanted):
    """The windows of the stretches marked in ``wanted``, in blocks.

    ``core`` is a hash of the bytes that all windows of a block share, ``span``
    one of all its bytes.

    A block holds neighbouring windows at about the same distance before their
    first anchor, so equal windows lie in blocks that share the same bytes.
    """
    width = max(1, length // 16)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, offset, data, bounds in _steps(batch.column(1), length):
                found = stretches(data, bounds, length)
                text = np.searchsorted(bounds, found.start, "right") - 1
                row, start = rows[first + text], found.start - bounds[text] + offset
                pick = np.flatnonzero(is_marked(wanted.value, (row ^ start).view(np.uint64)))
                if not len(pick):
                    continue
                count = found.count[pick]
                owner = np.repeat(pick, count)
                window = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + found.start[owner]
                # The first anchor at or after each window's start.
                distinct, rank = np.unique(found.values, return_inverse=True)
                scale = len(data) + 1
                order = rank * scale + found.places
                anchor = order[np.searchsorted(order, np.searchsorted(distinct, found.anchor)[owner] * scale + window)] % scale
                shared = anchor - (anchor - window) // width * width
                new = np.ones(len(owner), bool)
                new[1:] = (owner[1:] != owner[:-1]) | (shared[1:] != shared[:-1])
                begin = np.flatnonzero(new)
                core = running_hash(data, _CHECK_VALUES)(shared[begin], length - width + 1)
                piece = running_hash(data)
                sizes = np.diff(np.append(begin, len(owner)))
                span = mix64(piece(window[begin], sizes - 1 + length) ^ sizes.astype(np.uint64))
                hashes = piece(window, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row[owner[begin]]),
                        pa.array(start[owner[begin]]),
                        pa.array(window[begin] - found.start[owner[begin]] + start[owner[begin]]),
                        _pair(core, span, ("core", "span")),
                        pa.ListArray.from_arrays(pa.array(np.append(begin, len(owner)), pa.int32()), pa.array(hashes.view(np.int64))),
                    ],
                    ["row", "start", "first", "block", "windows"],
                )

    return describe, "row bigint, start bigint, first bigint, block struct<core:bigint,span:bigint>, windows array<bigint>"


def repeated_runs(docs: DataFrame, length: int = 400) -> DataFrame:
    """(row, start, end) of byte ranges to remove; ranges of one row may overlap.

    ``docs`` has ``row`` (a number that only equal texts may share) and
    ``text`` without NULLs.
    """
    spark = docs.sparkSession
    anchors = docs.mapInArrow(*_anchors(length)).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("more").alias("more"))
    anchors = anchors.filter("n > 1 or more").select("anchor").checkpoint(eager=True)
    path = scratch_path(spark, "stretches")
    docs.mapInArrow(*_contents(length, spark.sparkContext.broadcast(mark_values(anchors)))).write.parquet(path)
    found = spark.read.parquet(path)
    contents = found.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.max("again").alias("again"), F.min(F.struct("row", "start")).alias("at")
    )
    contents = contents.checkpoint(eager=True)
    copied = contents.filter("n > 1").select("content").distinct().checkpoint(eager=True)
    whole = keep_listed(found.select("row", "start", "count", "content"), copied).select(
        "row", "start", (F.col("start") + F.col("count") - 1 + length).alias("end")
    )

    # Anchors in several surroundings, or repeated within one.
    open_anchors = contents.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again")).filter("n > 1 or again")
    open_anchors = open_anchors.select("anchor").checkpoint(eager=True)
    # One stretch stands for all its copies.
    wanted = keep_listed(contents, open_anchors).select("at").checkpoint(eager=True)
    marks = mark_values(wanted.select(F.col("at.row").bitwiseXOR(F.col("at.start")).alias("place")))
    described = docs.mapInArrow(*_blocks(length, spark.sparkContext.broadcast(marks)))
    path = scratch_path(spark, "blocks")
    keep_listed(described.withColumn("at", F.struct("row", "start")), wanted).drop("at", "start").write.parquet(path)
    blocks = spark.read.parquet(path)
    kinds = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first")).alias("at"))
    kinds = kinds.checkpoint(eager=True)
    copied = kinds.filter("n > 1").select("block").checkpoint(eager=True)
    blockwise = keep_listed(blocks.select("row", "first", F.size("windows").alias("n"), "block"), copied).select(
        "row", F.col("first").alias("start"), (F.col("first") + F.col("n") - 1 + length).alias("end")
    )

    # Blocks that share only what their windows have in common; one stands for its copies.
    kinds = kinds.withColumn("core", F.col("block.core"))
    open_cores = kinds.groupBy("core").count().filter("count > 1").select("core").checkpoint(eager=True)
    chosen = keep_listed(kinds, open_cores).select("at").checkpoint(eager=True)
    path = scratch_path(spark, "windows")
    keep_listed(blocks.withColumn("at", F.struct("row", "first")), chosen).drop("at").write.parquet(path)
    windows = spark.read.parquet(path).select("row", "first", "block", F.posexplode("windows").alias("place", "window"))
    windows = windows.withColumn("string", F.struct("block.core", "window"))
    repeated = windows.groupBy("string").count().filter("count > 1").select("string").checkpoint(eager=True)
    begin = F.col("first") + F.col("place")
    single = keep_listed(without_listed(windows, copied), repeated).select(
        "row", begin.alias("start"), (begin + length).alias("end")
    )
    return whole.unionByName(blockwise).unionByName(single)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, runs = [], []
        for text, ranges in zip(batch.column("text"), batch.column("__ranges").to_pylist()):
            data = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for start, end in sorted((r["start"], r["end"]) for r in ranges or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            ends = [0, *(e for _, e in merged)]
            starts = [*(s for s, _ in merged), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(ends, starts)))
            runs.append([{"start": s, "end": e} for s, e in merged])
        columns = [c for c in batch.schema.names if c not in ("__ranges", "kept", "removed")]
        run = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in columns), pa.array(kept, pa.binary()), pa.array(runs, pa.list_(run))],
            [*columns, "kept", "removed"],
        )


def remove_repeated_strings(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes) and ``removed`` (maximal byte ranges).

    Texts are UTF-8 bytes; a cut may fall inside a character, so ``kept`` is
    binary. Strings are judged on the input, never across documents. Texts
    shorter than ``length`` and NULL texts, which count as empty, lose nothing.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    columns = [c for c in docs.columns if c not in ("kept", "removed")]
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*columns, F.xxhash64("doc_id", text).alias("__row"))
    runs = repeated_runs(rows.select(F.col("__row").alias("row"), text.alias("text")), length)
    ranges = runs.groupBy(F.col("row").alias("__row")).agg(F.collect_set(F.struct("start", "end")).alias("__ranges"))
    ranges = ranges.checkpoint(eager=True)
    hit = ranges.select("__row")
    touched = keep_listed(rows, hit).join(ranges, "__row")
    whole = without_listed(rows, hit).withColumn("__ranges", F.lit(None).cast(ranges.schema["__ranges"].dataType))
    run = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = docs.select(*columns).schema.add("kept", BinaryType()).add("removed", ArrayType(run))
    return touched.select(*columns, "__ranges").unionByName(whole.select(*columns, "__ranges")).mapInArrow(_cut, schema)
