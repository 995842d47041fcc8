"""Quality rules learned from labelled documents, as an ordered list of threshold conditions.

A rule is a conjunction of thresholds on a text's statistics, such as "more than
0.4 symbols a word and fewer than 3 words a line". Rules are found one after
another: a rule grows by the condition that best separates poor texts from good
ones on two thirds of the rows, loses its last conditions where that helps on
the other third, and takes the rows it covers out of sight of the next rule. The
list becomes one Spark expression; a text that meets no rule is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.llm.shingles import STEP_BYTES, mix64, text_bytes, text_steps, word_runs

# Words of the runs that count as repeated.
RUN_WORDS = 3
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

_BYTE = np.arange(256)
_GAP = (_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13))
_CLASSES = {
    # first bytes of characters, so that their number is that of code points
    "word_chars": ~_GAP & ((_BYTE & 0xC0) != 0x80),
    "n_symbols": np.isin(_BYTE, list(b"#*$%&|<>")),
    "n_capitals": (_BYTE >= 65) & (_BYTE <= 90),
    "n_digits": (_BYTE >= 48) & (_BYTE <= 57),
    "n_marks": np.isin(_BYTE, list(b"!?.,;:")),
}
_EXACT = mix64(_BYTE.astype(np.uint64) + np.uint64(1))

COUNTS = ("n_words", *_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# What rules may ask about, from the counts of a text. Lengths of words are left out:
# they tell languages apart, and labels may cover some languages only.
FEATURES = {
    "symbols_per_word": lambda s: s["n_symbols"] / s["n_words"],
    "marks_per_word": lambda s: s["n_marks"] / s["n_words"],
    "capital_share": lambda s: s["n_capitals"] / s["word_chars"],
    "digit_share": lambda s: s["n_digits"] / s["word_chars"],
    "words_per_line": lambda s: s["n_words"] / s["n_lines"],
    "repeated_line_share": lambda s: s["n_dup_lines"] / s["n_lines"],
    "repeated_word_share": lambda s: s["n_repeat_words"] / s["n_words"],
    "words": lambda s: s["n_words"],
}


def _byte_counts(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """How many bytes of each class every text has."""
    totals = np.zeros((len(_CLASSES), len(bounds) - 1), np.int64)
    for at in range(0, max(1, len(data)), STEP_BYTES):
        piece = data[at : at + STEP_BYTES]
        inside = np.clip(bounds - at, 0, len(piece))
        for total, members in zip(totals, _CLASSES.values()):
            total += np.diff(np.concatenate([[0], np.cumsum(members[piece])])[inside])
    return list(totals)


def _repeated_words(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a run found twice or more in it."""
    repeated = np.zeros(len(words) + 1, np.int64)
    if len(words) >= RUN_WORDS:
        text = np.repeat(np.arange(len(starts) - 1, dtype=np.uint64), np.diff(starts))
        n = len(words) - RUN_WORDS + 1
        runs = text[:n]
        for k in range(RUN_WORDS):
            runs = mix64(runs ^ words[k : k + n]) + np.uint64(k + 1)
        runs = runs[whole := np.flatnonzero(text[:n] == text[RUN_WORDS - 1 :])]
        ordered = np.sort(runs)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if len(twice):
            at = np.minimum(np.searchsorted(twice, runs), len(twice) - 1)
            first = whole[twice[at] == runs]
            covered = np.zeros(len(words), bool)
            for k in range(RUN_WORDS):
                covered[first + k] = True
            repeated[1:] = np.cumsum(covered)
    return np.diff(repeated[starts])


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of COUNTS per text; a NULL text has none of anything."""
    data, bounds = text_bytes(texts)
    out = []
    for (i, j), (words, starts) in zip(text_steps(bounds), word_runs(texts, _EXACT)):
        lines = [(t or "").split("\n") for t in texts[i:j].to_pylist()]
        filled = [[x for x in ls if x.strip(" \t\v\f\r")] for ls in lines]
        out.append(
            np.array(
                [
                    np.diff(starts),
                    *_byte_counts(data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]),
                    [len(x) for x in filled],
                    [len(x) - len(set(x)) for x in filled],
                    _repeated_words(words, starts),
                ]
            ).T
        )
    return np.concatenate(out) if out else np.zeros((0, len(COUNTS)), np.int64)


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def statistics(texts: pa.Array) -> pa.Array:
    """The COUNTS of each text."""
    return pa.StructArray.from_arrays([pa.array(c) for c in text_statistics(texts).T.copy()], list(COUNTS))


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    out = np.ones(len(next(iter(rows.values()))), bool)
    for c in rule:
        out &= rows[c.feature] > c.threshold if c.above else rows[c.feature] <= c.threshold
    return out


def _best_condition(rows: dict[str, np.ndarray], poor: np.ndarray) -> Condition | None:
    """The threshold with the highest information gain over covered poor rows."""
    p, n = poor.sum(), (~poor).sum()
    best, found = 1e-9, None
    for feature, values in rows.items():
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        below_p, below_n = np.cumsum(poor[order])[:-1], np.cumsum(~poor[order])[:-1]
        splits = ordered[1:] > ordered[:-1]
        for above in (False, True):
            kept_p, kept_n = (p - below_p, n - below_n) if above else (below_p, below_n)
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(splits & (kept_p > 0), kept_p * (np.log2(kept_p / (kept_p + kept_n)) - np.log2(p / (p + n))), -1)
            if len(gain) and gain.max() > best:
                k = int(gain.argmax())
                best, found = gain[k], Condition(feature, above, float((ordered[k] + ordered[k + 1]) / 2))
    return found


def _grown(rows: dict[str, np.ndarray], poor: np.ndarray) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(poor), bool)
    while (~poor[inside]).any() and (c := _best_condition({k: v[inside] for k, v in rows.items()}, poor[inside])):
        # A tighter threshold takes the place of a looser one.
        rule = (*(x for x in rule if x[:2] != c[:2]), c)
        inside = _covered(rule, rows)
    return rule


def learn_rules(
    rows: dict[str, np.ndarray], poor: np.ndarray, least_precision: float = 0.95, least_rows: int = 10, seed: int = 0
) -> list[Rule]:
    """Rules for poor rows, the first one found first.

    A rule counts only if at least ``least_precision`` of the rows it covers are
    poor, and at least ``least_rows``. The search ends with the first that fails.
    """
    rules: list[Rule] = []
    left = np.ones(len(poor), bool)
    part = np.random.default_rng(seed).random(len(poor))
    while poor[left].any():
        grow, prune = left & (part < 2 / 3), left & (part >= 2 / 3)
        if not poor[grow].any():
            break
        rule = _grown({k: v[grow] for k, v in rows.items()}, poor[grow])
        held = {k: v[prune] for k, v in rows.items()}

        def worth(r: Rule) -> float:
            inside = _covered(r, held)
            p, n = (poor[prune] & inside).sum(), (~poor[prune] & inside).sum()
            return (p - n) / (p + n + 1)

        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=worth, default=())
        inside = left & _covered(rule, rows)
        if not rule or poor[inside].sum() < max(least_rows, least_precision * inside.sum()):
            break
        rules.append(rule)
        left &= ~inside
        part = np.random.default_rng(seed + len(rules)).random(len(poor))
    return rules


def train_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, seed: int = 0) -> list[Rule]:
    """Rules from about ``sample_rows`` of the documents that ``labels`` (doc_id, quality) covers.

    Quality 0 is poor. Documents without words are left out. Without labels of
    both kinds there are no rules.
    """
    labelled = labels.filter("quality is not null").select("doc_id", "quality")
    scale = 1 << 30
    share = min(scale, int(scale * sample_rows / max(1, labelled.count())))
    chosen = labelled.filter(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(scale)) < share)
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "quality", statistics("text").alias("s"))
    table = rows.filter("s.n_words > 0").select("doc_id", "quality", "s.*").toPandas().sort_values(["doc_id", "quality"])
    if table["quality"].nunique() < 2:
        return []
    return learn_rules({k: f(table).to_numpy(float) for k, f in FEATURES.items()}, (table["quality"] == 0).to_numpy(), seed=seed)


def verdict(rules: list[Rule], counts: str | Column) -> Column:
    """Number of the first rule (from 1) that a text's COUNTS meet, NULL if none."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    out = F.when(F.lit(False), F.lit(0))
    for i, rule in enumerate(rules, 1):
        met = [FEATURES[c.feature](counts) > c.threshold if c.above else FEATURES[c.feature](counts) <= c.threshold for c in rule]
        out = out.when(reduce(and_, met), F.lit(i))
    # Texts without words have no shares to ask about.
    return F.when(counts["n_words"] > 0, out)


def judge(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with ``counts`` (see COUNTS), ``base_failed``, ``rule`` (the first one met) and ``kept``.

    Texts with fewer than 50 words, or with more than half of their words in
    repeated runs, fail before any rule. NULL texts have no words.
    """
    counted = docs.withColumn("counts", statistics("text"))
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    failed = (words < LEAST_WORDS) | (100 * repeated > MOST_REPEATED_PERCENT * words)
    judged = counted.withColumn("base_failed", failed).withColumn("rule", verdict(rules, "counts"))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
