"""Language identification that weighs a text's wording against what is said about it.

Four kinds of evidence are fused by Bayes' rule: how likely the text is under
each language's byte trigrams, the language its markup declares, the suffix of
its address, and the languages of its host. A host's share of each language is
smoothed with that of its domain, and the domain's with the whole corpus, so a
host with few pages says little. The last three are learned from the corpus
itself, by grouped sums of what the wording alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from starloom.llm.lookup import attach
from starloom.session import ensure_checkpoint_dir

TRIGRAM_BUCKETS = 1 << 15
# Neighbouring trigrams repeat each other's evidence; their sum counts by this much.
WORDING_WEIGHT = 0.2
# Rows that the wider group counts for when a narrower one is smoothed with it.
SMOOTHING_ROWS = 10.0
# How often a text is expected to be in none of the languages. Such a text is
# taken to hold all trigrams equally often.
UNKNOWN_SHARE = 0.01

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
# Everything but letters (bytes from 128 on belong to letters of most scripts) is a gap.
_FOLD[[b for b in range(128) if not chr(b).isalpha()]] = 32


class TextModel(NamedTuple):
    languages: list[str]
    # log-probability of each trigram bucket per language
    trigrams: np.ndarray


def _trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of the trigrams that start at each byte; 0 for runs of gaps."""
    folded = _FOLD[data]
    mixed = (folded[:-2] * 0x9E3779B1 + folded[1:-1] * 0x85EBCA77 + folded[2:] * 0xC2B2AE3D).astype(np.uint32)
    buckets = (mixed >> np.uint32(32 - 15)).astype(np.int64)
    buckets[(folded[:-2] == 32) & (folded[1:-1] == 32)] = 0
    return buckets


def _text_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    for text in texts.to_pylist():
        # gaps around the text make its first and last letters count as such
        yield _trigram_buckets(np.frombuffer(f" {text or ''}  ".encode(), np.uint8))


def train_text_model(docs: DataFrame, sample_rows: int = 20_000, seed: int = 0) -> TextModel:
    """Trigram frequencies per language from about ``sample_rows`` rows with a ``lang``."""
    labelled = docs.select("lang", "text").filter("lang is not null and text is not null")
    scale = 1 << 30
    share = min(scale, int(scale * sample_rows / max(1, labelled.count())))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, buckets in zip(batch.column(0).to_pylist(), _text_buckets(batch.column(1))):
                counts = totals.setdefault(lang, np.zeros(TRIGRAM_BUCKETS, np.int64))
                counts += np.bincount(buckets, minlength=TRIGRAM_BUCKETS)
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen)), pa.array(seen), pa.array(counts[seen])], ["lang", "bucket", "n"]
            )

    rows = (
        labelled.filter(F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(scale)) < share)
        .mapInArrow(count, "lang string, bucket bigint, n bigint")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .collect()  # at most TRIGRAM_BUCKETS rows per language
    )
    languages = sorted({r["lang"] for r in rows})
    counts = np.full((TRIGRAM_BUCKETS, len(languages)), 0.5)
    for r in rows:
        counts[r["bucket"], languages.index(r["lang"])] += r["n"]
    counts[0] = 1  # gaps say nothing
    logs = np.log(counts / counts.sum(axis=0))
    logs[0] = 0
    return TextModel(languages, logs)


def _wording(docs: DataFrame, model: TextModel) -> DataFrame:
    """``docs`` without its text, with ``wording``: log-likelihoods per language and of none, NULL without letters."""
    rest = [c for c in docs.columns if c != "text"]
    shared = docs.sparkSession.sparkContext.broadcast(model.trigrams)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = shared.value
        for batch in batches:
            scores = []
            for buckets in _text_buckets(batch.column("text")):
                buckets = buckets[buckets > 0]
                none = np.log(UNKNOWN_SHARE) - len(buckets) * np.log(TRIGRAM_BUCKETS) * WORDING_WEIGHT
                scores.append([*(logs[buckets].sum(axis=0) * WORDING_WEIGHT), none] if len(buckets) else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(scores, pa.list_(pa.float64()))], [*rest, "wording"]
            )

    schema = docs.select(*rest).schema.add("wording", ArrayType(DoubleType()))
    return docs.mapInArrow(score, schema)


def _shares(logs: Column) -> Column:
    """Probabilities from logarithms."""
    raised = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _sums(n: int) -> list[Column]:
    return [F.sum(F.col("share")[i]).alias(f"s{i}") for i in range(n)]


def _smoothed(n: int, wider: Column) -> Column:
    """Language shares of a group, with ``wider`` shares counting for some rows."""
    own = [F.coalesce(F.col(f"s{i}"), F.lit(0.0)) for i in range(n)]
    total = sum(own, F.lit(SMOOTHING_ROWS))
    return F.array(*[(own[i] + SMOOTHING_ROWS * wider[i]) / total for i in range(n)])


def identify(docs: DataFrame, model: TextModel, least: float = 0.5) -> DataFrame:
    """The language of every row of ``docs``, a table of id columns and evidence.

    ``text``, ``declared`` (markup language), ``suffix`` (last label of the
    address), ``host`` and ``domain`` are evidence; the last four may be NULL,
    which says nothing. Other columns are returned with ``language``,
    ``probability`` and ``kept``, in whose place earlier columns of these names
    go. A text without letters, or one that is less like any language than like
    random letters, has no language. One whose best language is less probable
    than ``least`` is not kept either. A model without languages can reject
    nothing: every row is kept, with no language. An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    n = len(model.languages)
    evidence = ("declared", "suffix", "host", "domain")
    own = [c for c in docs.columns if c not in ("text", *evidence, "language", "probability", "kept")]
    if not n:
        unknown = {"language": F.lit(None).cast("string"), "probability": F.lit(0.0), "kept": F.lit(True)}
        return docs.select(*own, *[value.alias(name) for name, value in unknown.items()])
    # Kept together, so that no name clashes with those used below.
    ids = ["row"]
    rows = _wording(docs.select(F.struct(*own).alias("row"), "text", *evidence), model).checkpoint(eager=True)
    known = rows.filter("wording is not null").withColumn("share", _shares(F.col("wording")))

    total = known.agg(*_sums(n)).first()
    everywhere = [((total[i] or 0.0) + 1) / (sum(x or 0.0 for x in total) + n) for i in range(n)]
    overall = F.array(*[F.lit(p) for p in everywhere])

    def prior(key: str, wider: DataFrame | None) -> DataFrame:
        """Smoothed language shares per ``key``, one checkpointed row each."""
        sums = known.groupBy(key, *(["domain"] if wider else [])).agg(*_sums(n))
        if wider:
            sums = sums.join(wider.withColumnRenamed("domain", "__d"), F.col("domain").eqNullSafe(F.col("__d")), "left")
            # a host lies in one domain; if it is listed under several, the largest counts
            sums = sums.groupBy(key).agg(
                *[F.sum(f"s{i}").alias(f"s{i}") for i in range(n)], F.max("domain_share").alias("domain_share")
            )
        shares = _smoothed(n, F.coalesce("domain_share", overall) if wider else overall)
        return sums.select(key, F.when(F.col(key).isNull(), overall).otherwise(shares).alias(f"{key}_share")).checkpoint(
            eager=True
        )

    domains = prior("domain", None)
    hosts = prior("host", domains)
    declared, suffixes = prior("declared", None), prior("suffix", None)
    # Rows without letters count in no group, so groups are met by left join there.
    found = known
    for table, key in ((hosts, "host"), (declared, "declared"), (suffixes, "suffix")):
        found = attach(found, table, key)

    # What a group says beyond the overall shares is its evidence; the host's
    # shares already hold the overall ones and serve as the prior.
    def fused(i: int) -> Column:
        said = [F.log(F.col(f"{k}_share")[i] / everywhere[i]) for k in ("declared", "suffix")]
        return F.col("wording")[i] + F.log(F.col("host_share")[i]) + said[0] + said[1]

    posterior = _shares(F.array(*[fused(i) for i in range(n)], F.col("wording")[n]))
    named = found.withColumn("posterior", posterior).withColumn("probability", F.array_max(F.slice("posterior", 1, n)))
    languages = F.array(*[F.lit(x) for x in model.languages])
    best = F.element_at(languages, F.array_position("posterior", F.col("probability")).cast("int"))
    best = F.when(F.col("probability") > F.col("posterior")[n], best)
    unnamed = rows.filter("wording is null").select(
        *ids, F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("probability"), F.lit(False).alias("kept")
    )
    kept = (F.col("probability") >= least).alias("kept")
    every = named.select(*ids, best.alias("language"), "probability", kept).unionByName(unnamed)
    return every.select("row.*", "language", "probability", "kept")


def page_evidence(pages: DataFrame) -> DataFrame:
    """Evidence of web pages (page_id, url, html): visible text and what is said about it."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    labels = F.split("host", r"\.")
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    lang = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})", 1))
    return pages.select("page_id", text.alias("text"), F.nullif(lang, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host")).select(
        "*",
        F.element_at(labels, -1).alias("suffix"),
        F.array_join(F.slice(labels, F.greatest(F.size(labels) - 1, F.lit(1)), 2), ".").alias("domain"),
    )
