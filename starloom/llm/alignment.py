"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. Where tokens of both end, the text can be
cut in two whose tokens have nothing to do with each other. A text is divided at
such a shared cut near its middle, found by bisection among the other
tokenizer's ends, and both halves are divided again. What has no shared cut is a
group. All intervals of many texts are divided side by side, one level at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.lookup import attach
from starloom.session import ensure_checkpoint_dir, scratch_path

# Characters whose words are aligned together. Longer texts are worked off in
# pieces: every single space between words is a shared cut.
STEP_CHARS = 1_000_000
STEP_WORDS = 200_000
# Words that a worker remembers, about 300 bytes each.
CACHED_WORDS = 500_000
# Steps away from the middle that all intervals take together.
NEAR = 8
# Id pairs (about 40 bytes each) that every executor may hold a copy of.
BROADCAST_PAIRS = 4_000_000
# Ids have to stay below 2**20.
_ID_BITS = 20

_ODD_SPACE = re.compile(r"^\s|\s$|\s | \s")
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write for bytes: visible Latin-1
    characters for themselves, those from U+0100 on for the others in turn."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Alignment(NamedTuple):
    """How the tokens of one text, or of a piece of one, belong together."""

    n_a: int
    n_b: int
    n_groups: int
    groups: bytes  # a1,a2|b1;a3|b2,b3
    pairs: np.ndarray  # linked ids, a << 20 | b
    links: np.ndarray  # how often each pair is linked


def joined(parts: list[Alignment]) -> Alignment:
    """The alignment of a text from those of its pieces."""
    a, b, groups, texts, pairs, links = zip(*parts)
    return Alignment(sum(a), sum(b), sum(groups), b";".join(texts), np.concatenate(pairs), np.concatenate(links))


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side end where one of the other side does.

    ``ends_a`` and ``ends_b`` are ascending byte offsets; ``ends`` are those of
    whole texts, which both contain.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    # An interval holds tokens low to high, and the end of the last one is shared.
    high = np.searchsorted(ends_a, ends)
    cut_a[high] = True
    cut_b[np.searchsorted(ends_b, ends)] = True
    low = np.concatenate([[0], high[:-1] + 1])
    while len(low := low[wide := low < high]):
        high = high[wide]
        middle = (low + high - 1) >> 1
        cut = np.full(len(low), -1)
        looking = np.arange(len(low))
        for k in range(2 * NEAR):
            at = middle[looking] + (k + 1) // 2 * (1 if k % 2 else -1)
            inside = (at >= low[looking]) & (at < high[looking])
            end = ends_a[np.where(inside, at, 0)]
            other = np.searchsorted(ends_b, end)
            hit = inside & (ends_b[other] == end)
            cut[looking[hit]] = at[hit]
            cut_b[other[hit]] = True
            looking = looking[~hit]
            reach = k // 2
            looking = looking[high[looking] - low[looking] > reach]
            if not len(looking):
                break
        for i in looking[high[looking] - low[looking] > NEAR]:  # long stretches without a cut near their middle
            end = ends_a[low[i] : high[i]]
            other = np.searchsorted(ends_b, end)
            hits = np.flatnonzero(ends_b[other] == end)
            if len(hits):
                best = hits[np.abs(hits + low[i] - middle[i]).argmin()]
                cut[i] = best + low[i]
                cut_b[other[best]] = True
        found = cut >= 0
        cut_a[cut[found]] = True
        low, high = np.concatenate([low[found], cut[found] + 1]), np.concatenate([cut[found], high[found]])
    return cut_a, cut_b


class Aligner:
    """Aligns texts under a byte-level ``tokenizers`` JSON file (a) and a SentencePiece model (b).

    Texts are read with a space before them. Strings of special tokens are
    plain text.
    """

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per Spark task
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_str(tokenizer_json)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_proto=piece_model)
        letters = byte_letters()
        vocabulary = self._a.get_vocab()
        self._bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self._bytes_a[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self._bytes_b = [
            bytes([int(p[3:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(self._b.id_to_piece(list(range(self._b.get_piece_size()))))
        ]
        if max(len(self._bytes_a), len(self._bytes_b)) > 1 << _ID_BITS:
            raise ValueError(f"vocabularies of more than {1 << _ID_BITS} ids are not supported")
        self._sizes = [np.array([len(x) for x in t]) for t in (self._bytes_a, self._bytes_b)]
        # Ids as text, followed by what separates them from the next one.
        self._texts = [
            np.array([f"{i}{c}" for i in range(len(t)) for c in (",", last)], "S")
            for t, last in ((self._bytes_a, "|"), (self._bytes_b, ";"))
        ]
        self._words: dict[str, tuple[bytes, bytes] | None] = {}

    def _learn(self, words: list[str]) -> None:
        """Encodes new words; those whose bytes a tokenizer changes have no ids."""
        a = [e.ids for e in self._a.encode_batch_fast([" " + w for w in words], add_special_tokens=False)]
        for word, ids_a, ids_b in zip(words, a, self._b.encode(words, num_threads=1)):
            plain = b" " + word.encode()
            same = b"".join([self._bytes_a[i] for i in ids_a]) == plain == b"".join([self._bytes_b[i] for i in ids_b])
            self._words[word] = (np.array(ids_a, "<u4").tobytes(), np.array(ids_b, "<u4").tobytes()) if same else None

    def align(self, texts: list[str | None]) -> list[Alignment | None]:
        """One alignment per text; None for a text without tokens.

        NULL and empty texts have none, nor do those whose bytes a tokenizer changes.
        """
        out: list[Alignment | None] = [None] * len(texts)
        step: list[tuple[int, list]] = []
        held = 0
        for i, text in enumerate(texts):
            if not text:
                continue
            words = _WORD_BREAK.split(text) if _ODD_SPACE.search(text) else text.split(" ")
            if len(self._words) > CACHED_WORDS:
                self._words = {}
            if new := list({w for w in words if w not in self._words}):
                self._learn(new)
            ids = [self._words[w] for w in words]
            if None in ids:
                continue
            if len(ids) > STEP_WORDS:
                pieces = [ids[k : k + STEP_WORDS] for k in range(0, len(ids), STEP_WORDS)]
                out[i] = joined([self._aligned([piece])[0] for piece in pieces])
                continue
            if held + len(ids) > STEP_WORDS:
                self._fill(out, step)
                step, held = [], 0
            step.append((i, ids))
            held += len(ids)
        self._fill(out, step)
        return out

    def _fill(self, out: list, step: list[tuple[int, list]]) -> None:
        if step:
            for (i, _), alignment in zip(step, self._aligned([ids for _, ids in step])):
                out[i] = alignment

    def _aligned(self, texts: list[list[tuple[bytes, bytes]]]) -> list[Alignment]:
        coded = [[b"".join([w[side] for w in words]) for words in texts] for side in (0, 1)]
        a, b = (np.frombuffer(b"".join(c), "<u4").astype(np.int64) for c in coded)
        last_a, last_b = (np.cumsum([len(x) // 4 for x in c]) for c in coded)
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        cut_a, cut_b = shared_cuts(ends_a, ends_b, ends_a[last_a - 1])

        # In the text of groups, a group's a-tokens follow the b-tokens of the groups before it.
        begins_b = np.concatenate([[0], np.flatnonzero(cut_b) + 1])
        ends_in_a = np.flatnonzero(cut_a) + 1
        listed = np.empty(len(a) + len(b), np.result_type(*(t.dtype for t in self._texts)))
        listed[np.arange(len(a)) + begins_b[np.cumsum(cut_a) - cut_a]] = self._texts[0][2 * a + cut_a]
        listed[np.arange(len(b)) + ends_in_a[np.cumsum(cut_b) - cut_b]] = self._texts[1][2 * b + cut_b]

        # Every byte offset where a token ends closes exactly one link.
        inner = np.flatnonzero(~cut_b)
        link_a = np.concatenate([np.arange(len(a)), np.searchsorted(ends_a, ends_b[inner])])
        link_b = np.concatenate([np.searchsorted(ends_b, ends_a), inner])
        text = np.searchsorted(last_a, link_a, "right").astype(np.uint64)
        keys = text << np.uint64(2 * _ID_BITS) | (a[link_a] << _ID_BITS | b[link_b]).astype(np.uint64)
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        links = np.diff(np.append(first, len(keys)))
        keys = keys[first]
        pairs = (keys & np.uint64((1 << 2 * _ID_BITS) - 1)).astype(np.int64)
        bounds = np.searchsorted(keys >> np.uint64(2 * _ID_BITS), np.arange(len(texts) + 1, dtype=np.uint64))
        groups = np.concatenate([[0], np.cumsum(cut_a)])[np.concatenate([[0], last_a])]

        out, from_a, from_b = [], 0, 0
        for i, (to_a, to_b) in enumerate(zip(last_a.tolist(), last_b.tolist())):
            written = listed[from_a + from_b : to_a + to_b].tobytes().translate(None, b"\0")[:-1]
            part = slice(bounds[i], bounds[i + 1])
            out.append(Alignment(to_a - from_a, to_b - from_b, int(groups[i + 1] - groups[i]), written, pairs[part], links[part]))
            from_a, from_b = to_a, to_b
        return out


@lru_cache(maxsize=1)
def _worker_aligner(tokenizer_json: str, piece_model: bytes) -> Aligner:
    return Aligner(tokenizer_json, piece_model)


def _steps(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about STEP_CHARS bytes each."""
    sizes = np.cumsum([len(t.as_buffer()) if t.is_valid else 0 for t in texts])
    first = 0
    while first < len(sizes):
        before = sizes[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(sizes, before + STEP_CHARS, "right")))
        yield first, end
        first = end


_COLUMNS = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, links array<int>"


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """How each text's tokens belong together: one row per row of ``docs`` (doc_id, text).

    ``groups`` lists the ids of every group as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``
    and ``n_groups`` count tokens and groups. Two tokens are linked when their
    bytes overlap: ``pairs`` are the linked ids (a << 20 | b; a pair may be listed
    more than once) and ``links`` how often. NULL and empty texts, and texts
    whose bytes a tokenizer changes, have no tokens, and an empty ``groups``.
    """
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer_json, piece_model))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _worker_aligner(*shared.value)
        nothing = Alignment(0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64))
        for batch in batches:
            for first, end in _steps(batch.column(1)):
                rows = [r or nothing for r in aligner.align(batch.column(1)[first:end].to_pylist())]
                a, b, groups, texts, pairs, links = zip(*rows)
                offsets = pa.array(np.concatenate([[0], np.cumsum([len(p) for p in pairs])]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[first:end],
                        *(pa.array(x, pa.int64()) for x in (a, b, groups)),
                        pa.array(texts, pa.binary()).cast(pa.string()),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pairs))),
                        pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(links).astype(np.int32))),
                    ],
                    ["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "links"],
                )

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(align, _COLUMNS)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold each id pair, and whether none of its b-id's is more common."""
    rows = aligned.select(F.explode(F.arrays_zip("pairs", "links")).alias("p"))
    counts = rows.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.links").alias("count"))
    counts = counts.withColumn("b", F.col("pair").bitwiseAND((1 << _ID_BITS) - 1)).checkpoint(eager=True)
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def weigh_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Per row of ``aligned`` (with a unique ``row``): ``n_links``, how many of them are
    their b-id's most common pair (``n_best``), and the sum of their pairs' counts."""
    counts = pair_counts(aligned).checkpoint(eager=True)
    rows = aligned.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("p")).select(
        "row", F.col("p.pairs").alias("pair"), F.col("p.links").cast("bigint").alias("links")
    )
    return attach(rows, counts, "pair", broadcast_pairs).groupBy("row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("count")).alias("count_sum"),
    )


def aligned_documents(docs: DataFrame, tokenizer_json: str, piece_model: bytes) -> DataFrame:
    """Every document's alignment in numbers, weighed by the links of the whole corpus.

    ``groups_sha256`` is the digest of the groups' text, empty for a text without
    tokens. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    path = scratch_path(spark, "alignments")
    aligned = align_tokens(docs, tokenizer_json, piece_model)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit(""))
    aligned.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "pairs", "links"
    ).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    found = stored.drop("pairs", "links").join(weigh_links(stored), "row", "left")
    return found.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256",
    )
