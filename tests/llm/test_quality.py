"""Quality statistics against a plain version, and rules learned from made-up labels."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import quality, shingles

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(runs)
    repeated = {i + k for i, r in enumerate(runs) if times[r] > 1 for k in range(3)}
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_capitals": len(re.findall("[A-Z]", text or "")),
        "n_digits": len(re.findall("[0-9]", text or "")),
        "n_marks": len(re.findall("[!?.,;:]", text or "")),
        "n_lines": len(lines),
        "n_dup_lines": sum(x in lines[:i] for i, x in enumerate(lines)),
        "n_repeat_words": len(repeated),
    }


@pytest.mark.parametrize("step", [40, 1 << 18])
def test_statistics_match_plain_version(odd_texts, monkeypatch, step):
    import pyarrow as pa

    monkeypatch.setattr(quality, "STEP_BYTES", step)
    monkeypatch.setattr(shingles, "STEP_BYTES", step)
    texts = [*odd_texts, "a b c a b c", "A b c a b c", "a b\n a b\n\n \na b", "é é é é #|", "x\x0by z x\x0cy z\r\n"]
    got = quality.text_statistics(pa.array(texts, pa.string()))
    assert [dict(zip(quality.COUNTS, r)) for r in got.tolist()] == [_plain(t) for t in texts]


def _labelled(spark):
    """Invented texts: plain ones, and poor ones full of symbols or capitals."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 90))]
        kind = i % 9
        if kind == 0:
            words = [w + "#" for w in words]
        if kind == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), int(kind > 1)))
    return spark.createDataFrame(rows, "doc_id bigint, text string, quality int")


def test_rules_find_poor_texts_they_have_not_seen(spark):
    table = _labelled(spark)
    labels = table.select("doc_id", "quality").filter("doc_id < 600")
    rules = quality.train_rules(table.drop("quality"), labels)
    assert 1 <= len(rules) <= 4
    unseen = quality.judge(table.filter("doc_id >= 600").withColumn("rule", F.lit("own")), rules)
    wrong = unseen.filter("kept != (quality = 1)").count()
    assert wrong <= 3
    assert unseen.filter("base_failed").count() == 0


def test_noise_gives_no_rules():
    rng = np.random.default_rng(0)
    rows = {k: rng.random(600) for k in quality.FEATURES}
    assert quality.learn_rules(rows, rng.random(600) < 0.2) == []


def test_without_usable_labels_only_the_limits_count(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, None)], "doc_id bigint, quality int")
    assert quality.train_rules(odd_docs, labels) == quality.train_rules(odd_docs, labels.limit(0)) == []
    assert quality.train_rules(no_docs, labels) == []
    assert quality.judge(no_docs, []).count() == 0
    for r in quality.judge(odd_docs, []).collect():
        plain = _plain(r.text)
        failed = plain["n_words"] < 50 or 100 * plain["n_repeat_words"] > 50 * plain["n_words"]
        assert (r.base_failed, r.kept) == (failed, not failed)
