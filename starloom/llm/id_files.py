"""Token ids of a corpus in compressed files, in ascending doc_id order.

A file is Parquet with one row per segment: whole documents one after another,
some million ids in all. A segment holds its documents' ids and lengths and the
range-coded blocks of :mod:`starloom.llm.id_coder`, each with its checksum. Any
segment can be read alone, and a lost task writes or reads its segments again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.id_coder import BATCH_BLOCKS, BLOCK_IDS, decode, encode
from starloom.llm.lookup import attach
from starloom.llm.tokens import worker_encoder

SEGMENT_IDS = BLOCK_IDS * BATCH_BLOCKS
_SEGMENT = (
    "segment bigint, n_ids bigint, id_bits int, doc_ids array<bigint>, doc_lengths array<bigint>, blocks array<binary>"
)


def write_ids(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0, vocabulary: int = 1 << 16) -> None:
    """Encode every text of ``docs`` whole, append ``end_id`` and write the ids to ``path``.

    Rows are sorted by doc_id, NULL first; a NULL text is the empty text.
    Segments are numbered in that order. ``vocabulary`` bounds the ids.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    id_bits = (vocabulary - 1).bit_length()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(tokenizer.value, end_id)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list[int | None] = []
        held: list[np.ndarray] = []

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            row = [number, len(ids), id_bits, doc_ids, [len(x) for x in held], encode(ids, id_bits)]
            types = [pa.int64(), pa.int64(), pa.int32(), *[pa.list_(pa.int64())] * 2, pa.list_(pa.binary())]
            names = [c.split()[0] for c in _SEGMENT.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

        size = 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                if held and size + len(ids) > SEGMENT_IDS:
                    yield segment()
                    number, size, doc_ids, held = number + 1, 0, [], []
                doc_ids.append(doc_id)
                held.append(ids)
                size += len(ids)
        if held:
            yield segment()

    ordered = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id").mapInArrow(segments, _SEGMENT).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            segment, n_ids, id_bits, doc_ids, lengths, blocks = (batch.column(c)[row].as_py() for c in range(6))
            ids = decode(blocks, n_ids, id_bits)
            ends = np.cumsum(lengths)
            # Bytes of the ids, sliced per document without copying.
            values = pa.Array.from_buffers(
                pa.binary(), len(ends), [None, pa.py_buffer(np.concatenate([[0], ends * 4]).astype(np.int32)), pa.py_buffer(ids)]
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([segment] * len(ends)), pa.array(doc_ids, pa.int64()), pa.array(ends - lengths), values],
                ["segment", "doc_id", "place", "ids"],
            )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: doc_id, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before this one, and ``ids`` are
    little-endian uint32 values. A block that fails its checksum stops the read.
    """
    stored = spark.read.parquet(path)
    # One row per segment: the ids before it, added up in order.
    before = Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.select("segment", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))
    found = stored.mapInArrow(_documents, "segment bigint, doc_id bigint, place bigint, ids binary")
    return attach(found, starts.checkpoint(eager=True), "segment").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "ids"
    )
