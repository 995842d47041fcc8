"""Packing token sequences into windows of equal length with little padding.

Each task packs its own documents online. A document longer than a window
fills whole windows; the remainder is placed by the sum-of-squares rule: among
all fill levels at which it fits, choose the one after which the squared
numbers of partly filled windows per level add up to the least. That keeps
windows at many different levels open, so that later remainders find a level
they complete. An array indexed by level holds the numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from starloom.llm.tokens import worker_encoder

SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)
# Sequence ids are the task's number above these bits and a count below them.
_COUNT_BITS = 36
# Pieces handed to Spark at a time.
_BATCH_PIECES = 4096

# doc_id, tokens of the document, position of the piece in it, ids
Piece = tuple[int | None, int, int, np.ndarray]


class LevelPacker:
    """Online packing of pieces into windows of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        # Partly filled windows per fill level; level 0 stands for a new one.
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(size)]

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[list[Piece]]:
        """Place a document; yields the windows it completes."""
        total, whole = len(ids), len(ids) - len(ids) % self.size
        for start in range(0, whole, self.size):
            yield [(doc_id, total, start, ids[start : start + self.size])]
        if whole < total:
            # a copy, so that an open window does not hold on to the whole document
            full = self._place((doc_id, total, whole, ids[whole:].copy()))
            if full:
                yield full

    def _place(self, piece: Piece) -> list[Piece] | None:
        length = len(piece[3])
        # Moving a window from level h to h + length changes the sum of squares
        # by 2 * (counts[h + length] - counts[h] + 1). A new window adds only to
        # its level, a completed one only leaves its own.
        levels = np.arange(0, self.size - length + 1)
        change = 2 * (self.counts[levels + length] - self.counts[levels] + 1)
        change[0] -= 1
        change[-1] -= 1
        change[1:][self.counts[levels[1:]] == 0] = np.iinfo(np.int64).max
        level = int(levels[np.argmin(change)])
        window = self.open[level].pop() if level else []
        self.counts[level] -= level > 0
        window.append(piece)
        if level + length == self.size:
            return window
        self.open[level + length].append(window)
        self.counts[level + length] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Lay the windows still open end to end, cutting pieces where one is full."""
        window: list[Piece] = []
        room = self.size
        for doc_id, total, start, ids in (p for level in self.open for w in level for p in w):
            while len(ids):
                window.append((doc_id, total, start, ids[:room]))
                start += len(ids[:room])
                ids, room = ids[room:], room - len(ids[:room])
                if not room:
                    yield window
                    window, room = [], self.size
        if window:
            yield window


def _rows(windows: Iterator[list[Piece]], first_id: int) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.binary()]
    rows: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for sequence, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, total, start, ids in window:
            rows.append((doc_id, start, len(ids), total, sequence, offset, ids.tobytes()))
            offset += len(ids)
        if len(rows) >= _BATCH_PIECES:
            yield batch()
            rows.clear()
    if rows:
        yield batch()


def pack(
    docs: DataFrame, tokenizer_json: str, end_id: int = 0, size: int = 1024, cached_words: int | None = None
) -> DataFrame:
    """Pieces of ``docs`` placed in sequences of at most ``size`` tokens.

    Every text is encoded whole and followed by ``end_id``; a NULL or empty
    text is ``end_id`` alone. Returns one row per piece: doc_id, ``start`` (the
    document's tokens before it), ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` in the sequence and the ``ids`` as little-endian uint32 values.
    Each token is in exactly one piece, and at most one sequence per task is
    shorter than ``size``. Repeated rows are packed as often as they come. An
    empty table gives no rows. Each worker remembers the tokens of about twice
    ``cached_words`` words, 250 bytes each; fewer save memory, cost time and
    change no rows.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value, end_id, cached_words)
        packer = LevelPacker(size)

        def windows() -> Iterator[list[Piece]]:
            for batch in batches:
                ids = batch.column(0).to_pylist()
                texts = (text.as_py() for text in batch.column(1))  # few at a time as Python strings
                for doc_id, tokens in zip(ids, encoder.encode(texts)):
                    yield from packer.add(doc_id, tokens)
            yield from packer.finish()

        yield from _rows(windows(), TaskContext.get().partitionId() << _COUNT_BITS)

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack_partition, SCHEMA)
