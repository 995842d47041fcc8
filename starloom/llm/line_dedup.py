"""Removing lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its words. Two lines match when their sets share at least
three quarters of their union. Equal sets meet first, and the earliest line
stands for them. The others are joined by prefix filtering: with the words of
each line ordered from rare to common, two matching lines share one of their
first quarter. Lines with such a word in common are candidates where their
sizes, the word's positions and a 128-bit sketch leave a match possible. (Each
word flips one bit of the sketch, so two sketches differ in no more bits than
the sets do in words.) A match counts once the full sets have been compared.

Lines are ordered by doc_id, then by position. Lines without words match
nothing and always stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starloom.llm.lookup import keep_listed, without_listed
from starloom.llm.shingles import mix64, word_runs
from starloom.session import ensure_checkpoint_dir, scratch_path

# Words are counted by this many hash values. Words that share a value count as
# equally common, which moves them in a line's order but changes no result.
RARITY_BUCKETS = 1 << 20
_RARITY_SHIFT = np.uint64(64 - 20)
# Lines with one word in common that one task looks through. A word with more
# lines has them compared block by block.
BLOCK_LINES = 500_000
# Sketches of unlike lines differ in about half of their 128 bits. A candidate
# that differs in no more than these, and in two bits fewer than a match may, is
# taken for a match until the sets are seen. Of a few differing words hardly any
# two flip the same bit, so there the margin is not needed.
SURE_BITS = 24
FEW_WORDS = 4

# Rows whose texts a worker holds as Python strings at a time.
STEP_ROWS = 500

_AT = "struct<doc_id:bigint,line:int>"


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), STEP_ROWS):
            yield batch.slice(first, STEP_ROWS)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in batches:
        for words, _ in word_runs(batch.column(0)):
            np.add.at(counts, (words >> _RARITY_SHIFT).astype(np.int64), 1)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen])], ["bucket", "n"])


def word_rarity(docs: DataFrame) -> np.ndarray:
    """How often words of each hash value occur in all texts: a table of fixed size."""
    rows = (
        docs.select("text").mapInArrow(_count_words, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    ).toArrow()
    # Every worker holds this table; counts beyond its type are equally common.
    rarity = np.zeros(RARITY_BUCKETS, np.int32)
    rarity[rows.column("bucket").to_numpy()] = np.minimum(rows.column("n").to_numpy(), np.iinfo(np.int32).max)
    return rarity


def _line_sets(texts: pa.Array, rarity: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Sets of the lines with words, some lines at a time.

    Yields for each line its text's index, its number in the text and where
    its words begin (with one more entry for the end), and all words: distinct
    within a line and ordered from rare to common.
    """
    lines = [(text or "").split("\n") for text in texts.to_pylist()]
    text = np.repeat(np.arange(len(lines)), [len(x) for x in lines])
    number = np.concatenate([np.arange(len(x)) for x in lines]) if lines else text
    first = 0
    for words, starts in word_runs(pa.array(chain.from_iterable(lines), pa.large_string())):
        line = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        words = words[np.lexsort((words, rarity[(words >> _RARITY_SHIFT).astype(np.int64)], line))]
        new = np.ones(len(words), bool)
        new[1:] = (words[1:] != words[:-1]) | (line[1:] != line[:-1])
        sizes = np.bincount(line[new], minlength=len(starts) - 1)
        filled = sizes > 0
        here = slice(first, first + len(sizes))
        begins = np.concatenate([[0], np.cumsum(sizes[filled])])
        yield text[here][filled], number[here][filled], begins, words[new]
        first += len(sizes)


def _at(doc_ids: pa.Array, text: np.ndarray, number: np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays([doc_ids.take(pa.array(text)), pa.array(number, pa.int32())], ["doc_id", "line"])


def prefix_words(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many of a line's rarest words can be the first one shared with a match."""
    return sizes + (-percent * sizes) // 100 + 1


def _prefixes(rarity, percent: int):
    """One row per line: set key, and what the join needs to know of the set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            for text, number, begins, words in _line_sets(batch.column(1), rarity.value):
                if not len(text):
                    continue
                sizes = np.diff(begins)
                keys = [np.add.reduceat(mix64(words + np.uint64(salt)), begins[:-1]).view(np.int64) for salt in (1, 2)]
                bit = np.uint64(1) << (words & np.uint64(63))
                upper = (words >> np.uint64(6)) & np.uint64(1) == 1
                bits = [np.bitwise_xor.reduceat(np.where(h, bit, np.uint64(0)), begins[:-1]) for h in (upper, ~upper)]
                rank = np.arange(len(words)) - np.repeat(begins[:-1], sizes)
                # A word that occurs once in the corpus leads to no other line.
                times = rarity.value[(words >> _RARITY_SHIFT).astype(np.int64)]
                early = np.flatnonzero((rank < np.repeat(prefix_words(sizes, percent), sizes)) & (times > 1))
                # A common word's lines are dealt to blocks, and every pair of blocks meets once.
                blocks = 1 + times[early] // BLOCK_LINES
                own = keys[0].view(np.uint64)[np.searchsorted(begins, early, "right") - 1].astype(np.int64) % blocks
                turn = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                early, own = np.repeat(early, blocks), np.repeat(own, blocks)
                pair = np.minimum(own, turn) << 16 | np.maximum(own, turn)
                offsets = pa.array(np.searchsorted(early, begins), pa.int32())
                known = (words[early].astype(np.uint32).view(np.int32), rank[early], pair, own)
                yield pa.RecordBatch.from_arrays(
                    [
                        _at(batch.column(0), text, number),
                        *map(pa.array, keys),
                        pa.array(sizes, pa.int32()),
                        *(pa.array(b.view(np.int64)) for b in bits),
                        *(pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in known),
                    ],
                    ["at", "key", "key2", *_LINE, *_WORD],
                )

    return describe


# What is known of a line, and of each of its early words: the word, its position
# in the line's order, the pair of blocks it looks through and the line's own block.
_LINE = ("n", "bits", "more_bits")
_WORD = ("word", "k", "pair", "own")
_DESCRIBED = (
    f"at {_AT}, key bigint, key2 bigint, n int, bits bigint, more_bits bigint, "
    + ", ".join(f"{c} array<int>" for c in _WORD)
)


def _by_word(lines: DataFrame) -> DataFrame:
    """One row per line, early word and pair of blocks."""
    return lines.select("at", *_LINE, F.inline(F.arrays_zip(*_WORD)))


def _look_back(percent: int, all_matches: bool):
    """For lines sorted within each word: earlier candidates, nearest first.

    A line stops looking at its first ``sure`` candidate. With ``all_matches``
    it looks on to the end, and only rows with a true ``asked`` look at all.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the word that the last batch ended with
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            old = len(held) if held is not None else 0
            if old:
                rows = pa.concat_tables([held, rows]).combine_chunks()
            n, bits, more_bits, word, k, pair, own = (rows.column(c).to_numpy() for c in (*_LINE, *_WORD))
            within = pair >> 16 == pair & 0xFFFF
            change = np.concatenate([[True], (word[1:] != word[:-1]) | (pair[1:] != pair[:-1])])
            start = np.maximum.accumulate(np.where(change, np.arange(len(word)), 0))
            looking = np.arange(old, len(word))
            if all_matches:
                looking = looking[rows.column("asked").to_numpy()[old:]]
            later, earlier, sure, back = [], [], [], 1
            while len(looking := looking[looking - back >= start[looking]]):
                other = looking - back
                total = n[looking] + n[other]
                shared = -(-percent * total // (100 + percent))
                possible = 100 * np.minimum(n[looking], n[other]) >= percent * np.maximum(n[looking], n[other])
                possible &= np.minimum(n[looking] - k[looking], n[other] - k[other]) >= shared
                differ = sum(np.bitwise_count((b[looking] ^ b[other]).view(np.uint64)) for b in (bits, more_bits))
                possible &= differ <= total - 2 * shared
                possible &= (own[looking] != own[other]) | within[looking]
                later.append(looking[possible])
                earlier.append(other[possible])
                most = total - 2 * shared
                likely = (differ <= SURE_BITS) & ((differ <= most - 2) | (most <= FEW_WORDS))
                sure.append(likely[possible])
                if not all_matches:
                    looking = looking[~possible | ~likely]
                back += 1
            if later:
                at = rows.column("at")
                found = pa.table({"at": at.take(np.concatenate(later)), "match": at.take(np.concatenate(earlier)),
                                  "sure": np.concatenate(sure)})
                yield from found.combine_chunks().to_batches()
            held = rows.slice(start[-1]) if len(word) else held

    return search


def _candidates(rows: DataFrame, percent: int, all_matches: bool) -> DataFrame:
    return (
        rows.repartition("word", "pair")
        .sortWithinPartitions("word", "pair", "at")
        .mapInArrow(_look_back(percent, all_matches), f"at {_AT}, match {_AT}, sure boolean")
        .groupBy("at", "match")
        .agg(F.max("sure").alias("sure"))
        .checkpoint(eager=True)
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, rarity, percent: int) -> DataFrame:
    """Those of ``pairs`` (at, match) whose full sets match."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            for text, number, begins, words in _line_sets(batch.column(1), rarity.value):
                sets = pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([_at(batch.column(0), text, number), sets], ["line", "words"])

    lines = pairs.select(F.explode(F.array("at", "match")).alias("line")).distinct().checkpoint(eager=True)
    docs = lines.select("line.doc_id").distinct().checkpoint(eager=True)
    sets = keep_listed(keep_listed(texts, docs).mapInArrow(full_sets, f"line {_AT}, words array<bigint>"), lines)
    sets = sets.checkpoint(eager=True)
    both = pairs.join(sets.toDF("at", "one"), "at").join(sets.toDF("match", "other"), "match")
    shared = F.size(F.array_intersect("one", "other"))
    return both.filter(100 * shared >= percent * (F.size("one") + F.size("other") - shared)).select("at", "match")


def kept_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Places (``at``: doc_id, line) of the lines with words that match no earlier one."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    texts = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").filter("doc_id is not null")
    rarity = spark.sparkContext.broadcast(word_rarity(texts))
    described = texts.mapInArrow(_prefixes(rarity, percent), _DESCRIBED)
    firsts = described.groupBy("key", "key2").agg(F.min(F.struct("at", *_LINE, *_WORD)).alias("first"))
    path = scratch_path(spark, "lines")
    firsts.select("first.*").write.parquet(path)
    lines = spark.read.parquet(path)

    pairs = _candidates(_by_word(lines), percent, all_matches=False)
    matched = _confirmed(pairs, texts, rarity, percent).select("at").distinct().checkpoint(eager=True)
    # A line that stopped at a sure candidate, but matches none, looks at the rest.
    open_lines = pairs.filter("sure").select("at").distinct().join(matched, "at", "left_anti").checkpoint(eager=True)
    asked = keep_listed(lines, open_lines)
    words = asked.select(F.explode("word").alias("word")).distinct().checkpoint(eager=True)
    rows = keep_listed(_by_word(lines), words)
    rows = keep_listed(rows, open_lines).withColumn("asked", F.lit(True)).unionByName(
        without_listed(rows, open_lines).withColumn("asked", F.lit(False))
    )
    every = _candidates(rows, percent, all_matches=True)
    late = _confirmed(every, texts, rarity, percent).select("at")
    return lines.select("at").join(matched.unionByName(late).distinct(), "at", "left_anti")


def remove_repeated_lines(docs: DataFrame, percent: int = 75) -> DataFrame:
    """``docs`` without the lines that match an earlier one.

    ``text`` holds the remaining lines; ``n_lines`` and ``n_removed`` count
    those before and those taken out. Rows stay, even if no line is left. A NULL
    text stays NULL and has no lines, a row without doc_id keeps all. Of repeated
    rows with one doc_id and text, each keeps the lines of the first.
    """
    kept = kept_lines(docs, percent).groupBy(F.col("at.doc_id").alias("__doc")).agg(
        F.collect_set("at.line").alias("__kept")
    )
    joined = docs.join(kept, F.col("doc_id") == F.col("__doc"), "left").drop("__doc")
    columns = [c for c in docs.columns if c not in ("n_lines", "n_removed")]
    no_order = np.zeros(RARITY_BUCKETS, np.int32)

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            texts = batch.column("text").to_pylist()
            lines = [t.split("\n") if t is not None else [] for t in texts]
            removed = [set() for _ in texts]
            for text, number, _, _ in _line_sets(batch.column("text"), no_order):
                for t, line in zip(text.tolist(), number.tolist()):
                    removed[t].add(line)
            for gone, kept, doc_id in zip(removed, batch.column("__kept").to_pylist(), batch.column("doc_id").to_pylist()):
                gone.difference_update(kept or (), gone.copy() if doc_id is None else ())
            left = [
                None if t is None else "\n".join(x for i, x in enumerate(ls) if i not in gone)
                for t, ls, gone in zip(texts, lines, removed)
            ]
            arrays = [pa.array(left, pa.string()) if c == "text" else batch.column(c) for c in columns]
            counts = [pa.array([len(x) for x in part], pa.int64()) for part in (lines, removed)]
            yield pa.RecordBatch.from_arrays([*arrays, *counts], [*columns, "n_lines", "n_removed"])

    schema = docs.select(*columns).schema.add("n_lines", LongType()).add("n_removed", LongType())
    return joined.select(*columns, "__kept").mapInArrow(rewrite, schema)
