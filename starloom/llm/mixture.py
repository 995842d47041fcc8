"""Mixing sources to target weights, measured in words.

Every document gets a random key by hashing it, and the keys of a source are
cut into equal ranges. Word sums per range, added up in key order, show in
which range a source's budget runs out; only that range is sorted, to find the
document and the word at which to stop. A source first gives as many whole
passes over its documents as its budget holds. Text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.lookup import BROADCAST_ROWS, attach
from starloom.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"

# Key ranges per source. The range in which a source's budget ends is sorted
# by one task, which then holds about this share of the source's documents.
RANGES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _random_key(seed: int) -> Column:
    """Uniform in [0, 1), the same on every run; rows equal in id and text share it."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))


def source_targets(
    sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float
) -> DataFrame:
    """Word targets for ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``total_share`` of all words. No target exceeds ``max_epochs`` times its
    source; what is above is shared again by weight among the others. Sources
    reach their limit in the order of limit per weight, so one pass in that
    order finds the level at which the rest of them stand.
    """
    everything = Window.partitionBy(F.lit(0))
    in_order = everything.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1
    weighed = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", F.col("source_size") * float(max_epochs))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    before = everything.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    budget = F.sum("source_size").over(everything) * float(total_share)
    level = (budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levelled = weighed.withColumn("level", level)
    # The level at the first source that it leaves below its limit; without
    # such a source, all give all they can.
    final = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    return levelled.select(
        "source",
        "source_size",
        F.coalesce(F.least(F.col("limit"), final * F.col("weight")), F.col("limit")).alias("target"),
    )


def _source_cuts(
    keyed: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float, ranges: int
) -> DataFrame:
    """Where each source stops: one checkpointed row per source.

    ``keyed`` has source, size and u (the random key). ``epochs`` whole passes
    are followed by one over the keys below ``cut``; rows whose key equals
    ``cut`` (one document, or copies of one row) still give ``room`` words each.
    """
    by_range = (
        keyed.groupBy("source", F.floor(F.col("u") * ranges).alias("range"))
        .agg(F.sum("size").alias("words"))
        .checkpoint(eager=True)
    )
    sizes = by_range.groupBy("source").agg(F.sum("words").alias("source_size"))
    budget = F.round("target").cast("long")
    targets = source_targets(sizes, weights, total_share, max_epochs).select(
        "*",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0)).alias("epochs"),
        F.when(F.col("source_size") > 0, F.pmod(budget, F.col("source_size"))).otherwise(F.lit(0)).alias("rest"),
    )
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    running = by_range.withColumn("before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
    t = targets.select(F.col("source").alias("__source"), "rest")
    last_range = (
        running.join(t, running["source"].eqNullSafe(t["__source"]))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select("__source", F.col("range").alias("__range"), "before", "rest")
    ).checkpoint(eager=True)
    inside = Window.partitionBy("source").orderBy("u").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        keyed.join(
            last_range,
            keyed["source"].eqNullSafe(F.col("__source")) & (F.floor(keyed["u"] * ranges) == F.col("__range")),
        )
        .groupBy("source", "u", "before", "rest")
        .agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("rows"))
        .withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(inside), F.lit(0)))
        .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
        .select(
            F.col("source").alias("__source"),
            F.col("u").alias("cut"),
            F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("room"),
        )
    )
    return (
        targets.join(cut, targets["source"].eqNullSafe(cut["__source"]), "left")
        .select(
            "source", "source_size", "target", "epochs",
            F.coalesce("cut", F.lit(0.0)).alias("cut"), F.coalesce("room", F.lit(0)).alias("room"),
        )
        .checkpoint(eager=True)
    )


def allocate(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    ranges: int = RANGES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """How many words of each document the mix takes, without the texts.

    Returns doc_id, ``size`` (its words), ``source_size``, ``target`` (its
    source's) and ``taken`` (repeats counted), one row per row of ``docs``. The
    ``taken`` of a source add up to its rounded target. No document gives more
    than ``max_epochs``, rounded up, times its size; without words or text it
    gives none. Reruns agree.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), _random_key(seed).alias("u")
    ).checkpoint(eager=True)
    cuts = _source_cuts(keyed, weights, total_share, max_epochs, ranges)
    last_pass = F.when(F.col("u") < F.col("cut"), F.col("size")).when(F.col("u") == F.col("cut"), F.col("room"))
    return attach(keyed, cuts, "source", broadcast_rows).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.coalesce(last_pass, F.lit(0))).cast("long").alias("taken"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 0,
    ranges: int = RANGES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as its source's passes take it.

    The document at which a source's budget runs out comes once more with only
    the words that still fit. Documents without words are left out. Columns are
    those of ``docs``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.select("source", word_count(F.col("text")).alias("size"), _random_key(seed).alias("u")).checkpoint(
        eager=True
    )
    cuts = _source_cuts(keyed, weights, total_share, max_epochs, ranges).select(
        "source", F.struct("epochs", "cut", "room").alias("__mix")
    )
    placed = attach(docs.withColumn("__u", _random_key(seed)), cuts, "source", broadcast_rows).filter(
        F.col("text").rlike(WORD)
    )
    at_cut = (F.col("__u") == F.col("__mix.cut")) & (F.col("__mix.room") > 0)
    whole = F.col("__mix.epochs") + (F.col("__u") < F.col("__mix.cut")).cast("long")
    # One entry per appearance: 0 for the whole text, else the words to keep.
    appearances = F.concat(
        F.array_repeat(F.lit(0).cast("long"), whole.cast("int")),
        F.when(at_cut, F.array(F.col("__mix.room").cast("long"))).otherwise(F.array().cast("array<long>")),
    )
    leading = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), 1, F.col("__words").cast("int")), " ")
    return placed.withColumn("__words", F.explode(appearances)).select(
        *[
            F.when(F.col("__words") == 0, F.col("text")).otherwise(leading).alias("text") if c == "text" else F.col(f"`{c}`")
            for c in docs.columns
        ]
    )
