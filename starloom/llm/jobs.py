"""The corpus operators over a folder of Parquet tables, with production parameters.

Each function takes a session and the folder and returns one row per document
unless it says otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, exact_dedup, id_files, language, line_dedup, mixture, near_dedup, packing, pii, quality, substring_dedup
from starloom.session import scratch_path


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file at ``path``, by default byte_bpe_50k.json in $TOKENIZER_DIR."""
    return Path(path or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json").read_text()


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emails, IP addresses, card and phone numbers in every text.

    ``n_<kind>`` and ``base_sha256`` cover the spans in strict formats;
    ``spans`` lists all of them as kind:start:end, joined by commas.
    """
    docs = documents(spark, source_dir)
    found = pii.find_spans(docs, pii.train_scorer(docs))
    strict = F.filter("spans", lambda s: s["strict"])

    def number(kind: str) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *map(number, pii.KINDS),
        F.sha2(listed(strict), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies of each text and the one that stays, through a new digest index."""
    index = exact_dedup.DigestIndex(
        spark,
        f"digest_index_{uuid4().hex[:12]}",
        scratch_path(spark, "digest-index"),
        buckets=int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return exact_dedup.deduplicate(documents(spark, source_dir).select("doc_id", "text"), index)


def repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur again."""
    left = substring_dedup.remove_repeated_strings(documents(spark, source_dir).select("doc_id", "text"))
    n_kept = F.octet_length("kept").cast("bigint")
    n_removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return left.select(
        "doc_id",
        (n_kept + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from each document."""
    return mixture.allocate(documents(spark, source_dir))


def document_evidence(docs: DataFrame) -> DataFrame:
    """Documents as evidence of their language: their text, and their source as the host."""
    nothing = F.lit(None).cast("string")
    return docs.select(
        "doc_id",
        "text",
        F.col("source").alias("host"),
        *[nothing.alias(c) for c in ("declared", "suffix", "domain")],
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, from its wording and its source's other documents."""
    docs = documents(spark, source_dir)
    return language.identify(document_evidence(docs), language.train_text_model(docs))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each web page, also from its markup, address and host."""
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    return language.identify(language.page_evidence(pages), language.train_text_model(documents(spark, source_dir)))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document or line already has."""
    return line_dedup.remove_repeated_lines(documents(spark, source_dir).select("doc_id", "text"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 75% of their five-word shingles."""
    return near_dedup.group_near_duplicates(documents(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens.

    One row per piece; its ids are given by their CRC-32.
    """
    pieces = packing.pack(documents(spark, source_dir), tokenizer_json())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's token ids lie in compressed files, as read back from them."""
    path = scratch_path(spark, "token-ids")
    id_files.write_ids(documents(spark, source_dir), path, tokenizer_json())
    return id_files.read_ids(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def aligned_tokens(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How each document's tokens in a byte-level vocabulary and in SentencePiece pieces belong together.

    The files byte_bpe_50k.json and piece_bpe_32k.model are taken from
    ``tokenizer_dir``, by default $TOKENIZER_DIR.
    """
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    model = (folder / "piece_bpe_32k.model").read_bytes()
    return alignment.aligned_documents(documents(spark, source_dir), tokenizer_json(str(folder / "byte_bpe_50k.json")), model)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of each text and whether fixed limits and rules learned from the labels keep it."""
    docs = documents(spark, source_dir).select("doc_id", "text")
    rules = quality.train_rules(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.judge(docs, rules).select("doc_id", *[f"counts.{c}" for c in counts], "base_failed", "kept")
