"""From raw documents to training sequences, stage by stage.

Each stage takes a session, the documents that the last one left and the folder
of source tables. Its result is written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, line_dedup, mixture, near_dedup, packing
from starloom.llm.jobs import document_evidence, documents, tokenizer_json
from starloom.llm.lookup import without_listed
from starloom.session import scratch_path

# Words whose tokens a worker remembers while packing. Executors still hold memory
# from the stages before, so these are fewer than packing alone would keep.
PACKING_WORDS = 100_000


def _as_documents(docs: DataFrame, like: DataFrame) -> DataFrame:
    """The columns of ``like``, with the length of the text as it is now."""
    return docs.withColumn("n_chars", F.length("text").cast("bigint")).select(*like.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    found = language.identify(document_evidence(docs), language.train_text_model(docs))
    return without_listed(docs, found.filter("not kept").select("doc_id").checkpoint(eager=True)).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that an earlier line already says; documents stay, even if left empty."""
    return _as_documents(line_dedup.remove_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    found = near_dedup.group_near_duplicates(docs)
    return without_listed(docs, found.filter("not kept").select("doc_id").checkpoint(eager=True)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and cut sources to their target weights; documents without words go."""
    return _as_documents(mixture.mix(docs), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the tokens of all documents into training sequences."""
    return packing.pack(docs, tokenizer_json(), cached_words=PACKING_WORDS)


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
