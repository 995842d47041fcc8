"""Exact, near, line and string deduplication against brute force."""

import random

import duckdb
import numpy as np

from starloom.llm import near_dedup
from starloom.llm.exact_dedup import DigestIndex, deduplicate
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.substring_dedup import STEP_WINDOWS, remove_repeated_strings
from tests.llm import brute


def _index(spark, tmp_root, name):
    return DigestIndex(spark, name, f"{tmp_root}/index", buckets=4)


def test_exact_duplicates_match_duckdb(spark, tmp_root, odd_docs, odd_texts):
    import pathlib

    import starloom.llm

    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", list(enumerate(odd_texts)))
    sql = pathlib.Path(starloom.llm.__file__).with_name("exact_duplicates.sql").read_text()
    got = deduplicate(odd_docs, _index(spark, tmp_root, "exact_all"))
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(sql).fetchall())


def test_index_keeps_what_earlier_batches_brought(spark, tmp_root, no_docs):
    index = _index(spark, tmp_root, "exact_batches")
    first = spark.createDataFrame([(1, "a"), (2, "A"), (3, None)], "doc_id bigint, text string")
    second = spark.createDataFrame([(4, "a"), (5, "new"), (6, "")], "doc_id bigint, text string")
    deduplicate(first, index)
    assert deduplicate(no_docs, index).count() == 0
    reopened = DigestIndex(spark, "exact_reopened", f"{tmp_root}/index", buckets=4)
    got = {r.doc_id: (r.keep_id, r.kept) for r in deduplicate(second, reopened).collect()}
    assert got == {4: (2, False), 5: (5, True), 6: (3, False)}
    assert reopened.entries().count() == 3


def test_near_duplicates_match_brute_force(odd_docs, odd_texts, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", 3)  # several blocks per bucket
    sets = {i: brute.shingles(t) for i, t in enumerate(odd_texts)}
    groups = brute.components(sets)
    got = near_dedup.group_near_duplicates(odd_docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), groups[i], groups[i] == i) for i, s in sets.items()
    }


def test_no_link_between_small_sets_is_lost(spark):
    """Thousands of pairs of eight and seven words, with three of four shingles in common."""
    rows = []
    for i in range(3000):
        words = [f"w{i}x{k}" for k in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7]))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.group_near_duplicates(docs)
    assert got.filter("component_id != doc_id - doc_id % 2").count() == 0


def test_near_duplicates_of_nothing(no_docs):
    assert near_dedup.group_near_duplicates(no_docs).count() == 0


def test_signatures_estimate_similarity_without_bias():
    rng = np.random.default_rng(0)
    errors = []
    for _ in range(300):
        pool = np.unique(rng.integers(0, 1 << 63, 50).astype(np.uint64))
        one, other = pool[:40], pool[10:]
        equal = np.mean(near_dedup.signature(one) == near_dedup.signature(other))
        errors.append(equal - len(np.intersect1d(one, other)) / len(pool))
    assert abs(np.mean(errors)) < 0.006
    # independent positions would give this deviation; visiting each once gives less
    assert np.std(errors) < np.sqrt(0.6 * 0.4 / near_dedup.POSITIONS)


def test_repeated_lines_match_brute_force(odd_docs, odd_texts):
    got = remove_repeated_lines(odd_docs)
    assert got.columns == [*odd_docs.columns, "n_lines", "n_removed"]
    rows = {r.doc_id: r for r in got.collect()}
    want = brute.without_repeated_lines(enumerate(odd_texts))
    assert {i: r.text for i, r in rows.items()} == want
    for i, text in enumerate(odd_texts):
        assert rows[i].n_lines == (0 if text is None else text.count("\n") + 1)


def test_short_lines_that_repeat_go_and_blank_ones_stay(spark):
    texts = ["All rights reserved.\n\nYes\na b c d", "all rights reserved.\n\nNo\na b c", "- -\n \nyes\n-\na b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert got == {0: (texts[0], 0), 1: ("\nNo", 2), 2: ("- -\n \na b", 2)}


def test_repeated_lines_of_nothing(no_docs):
    assert remove_repeated_lines(no_docs).count() == 0


def test_repeated_strings_match_brute_force(spark, odd_docs, odd_texts, no_docs):
    periodic = [(1000, "ab" * 60), (1001, "q" * 41), (1002, "r" * 40)]
    docs = odd_docs.select("doc_id", "text").unionByName(spark.createDataFrame(periodic, "doc_id bigint, text string"))
    got = {r.doc_id: r for r in remove_repeated_strings(docs, length=40).collect()}
    want = brute.without_repeated_strings([*enumerate(odd_texts), *periodic], 40)
    assert {i: bytes(r.kept) for i, r in got.items()} == want
    for r in got.values():
        assert len(r.kept) + sum(run.end - run.start for run in r.removed) == len((dict([*enumerate(odd_texts), *periodic])[r.doc_id] or "").encode())
    assert remove_repeated_strings(no_docs).count() == 0


def test_repeated_strings_in_long_texts_and_changed_surroundings(spark):
    """Passages in changing surroundings, and a text that is looked at in parts with repeats where they meet."""
    rng = random.Random(3)
    passages = ["".join(rng.choices("abcdef ", k=n)) for n in (64, 65, 90, 150, 400)]
    texts = ["".join(rng.choice(passages) if rng.random() < 0.4 else "".join(rng.choices("abcdef ", k=rng.randint(1, 90)))
                     for _ in range(rng.randint(1, 25))) for _ in range(60)]
    long = "".join(rng.choices("abcdefghijklmnop", k=STEP_WINDOWS + 500))
    texts += [texts[0], "abc" * 700, "", "x" * 64, long, long[STEP_WINDOWS - 100 : STEP_WINDOWS + 100]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_strings(docs, length=64).collect()}
    assert got == brute.without_repeated_strings(enumerate(texts), 64)
