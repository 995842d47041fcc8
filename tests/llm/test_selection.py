"""Personal data, languages, source mixing and fingerprints."""

import pathlib
import random
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import starloom.llm
from starloom.llm import language, lookup, mixture, pii
from starloom.llm.fingerprints import fingerprint, likeness
from starloom.llm.shingles import text_shingles, text_words
from tests.llm import brute

# All names, addresses and numbers below are made up for the tests.
PARTS = ["1", "23", ".", "@", "a.b", "+", "4", "-", " ", "(", ")", "x", "192.168.1.1", "4111111111111111",
         "+1 415 555 1234", "a@b.co", "_", "%", "é", "00", "255"]


def test_strict_spans_match_plain_patterns():
    rng = random.Random(5)
    for _ in range(20000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 12)))
        assert [tuple(s) for s in pii.strict_spans(text)] == brute.strict_spans(text)


@pytest.fixture(scope="module")
def scorer(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(400):
        phone = f"+1 ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        rows.append((f"please call {phone} or write w{rng.randint(1, 99)}@mail{rng.randint(1, 9)}.example.com today",))
    return pii.train_scorer(spark.createDataFrame(rows, "text string"))


def test_scored_spans_are_added_beside_strict_ones(spark, scorer):
    texts = ["write to jo.doe [at] mail (dot) example (dot) com", "on 2021-03-14 10:22 we met", None, "",
             "call +1 (415) 555-1234 now", "pi is 3.14159265358979"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: [(s.kind, s.strict) for s in r.spans] for r in pii.find_spans(docs, scorer).collect()}
    assert found == {0: [("email", False)], 1: [], 2: [], 3: [], 4: [("phone", True)], 5: []}


def test_loose_notations_are_found_in_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    scorer = pii.train_scorer(docs.filter("doc_id % 2 = 0"))
    personal = {
        "ring 415-555-1234 today": ["415-555-1234"],
        "or 0044 20 7946 0958, please": ["0044 20 7946 0958"],
        "ask jane at example dot com first": ["jane at example dot com"],
        "host 192[.]168[.]1[.]1 is down": ["192[.]168[.]1[.]1"],
        "paid by 4111 1111 1111 1111 123 then": ["4111 1111 1111 1111"],
        "both 5551234567 5559876543 ring": ["5551234567", "5559876543"],
    }
    harmless = ["pi is 3.14159265358979", "on 2024-03-12 10:44:12 it rained", "we looked at example.com", "parts 1. 12. 3. 40 follow",
                "from 12/03/2024 - 14/03/2024", "we met at home. Then we left", "they stop at the dot 12", "1 234 567 890 people"]
    texts = [*personal, *harmless]
    found = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), scorer).collect()
    assert {texts[r.doc_id]: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in found} == personal | {t: [] for t in harmless}

    # Made-up data between the words of texts that the trees have not seen.
    rows, want = [], {}
    for doc_id, text in docs.filter("doc_id % 2 = 1 and length(text) > 200").collect():
        start = text.find(" ", 100) + 1
        for kind, body in pii._made_up(f"held out {doc_id}")[doc_id % 5 :: 5]:
            want[len(rows)] = (kind, start, start + len(body))
            rows.append((len(rows), f"{text[:start]}{body} {text[start:]}"))
    spans = pii.find_spans(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8), scorer).collect()
    hits = sum(want[r.doc_id] in {tuple(s)[:3] for s in r.spans} for r in spans)
    assert hits >= 0.9 * len(want) > 0


def test_national_numbers_in_the_training_texts_are_found(spark):
    rng = random.Random(6)

    def number():
        return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    rows = [(i, f"ring +1 {number()} or {number()}, write to a@b.example") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = pii.find_spans(docs, pii.train_scorer(docs)).collect()
    assert {tuple((s.kind, s.strict) for s in r.spans) for r in found} == {
        (("phone", True), ("phone", False), ("email", True))
    }


def test_without_examples_only_strict_spans_are_found(spark, no_docs):
    docs = spark.createDataFrame([(1, "a@b.co"), (1, "a@b.co")], "doc_id bigint, text string")
    assert pii.train_scorer(no_docs) is None
    assert [len(r.spans) for r in pii.find_spans(docs, None).collect()] == [1, 1]


def test_language_by_wording_alone_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    model = language.train_text_model(docs.filter(~held_out))
    nothing = [F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host", "domain")]
    found = language.identify(docs.filter(held_out).select("doc_id", "lang", "text", *nothing), model)
    assert found.filter("language = lang and kept").count() > 0.98 * found.count() > 0


def test_texts_in_no_trained_language_are_not_kept(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    rng = random.Random(8)
    letters = ["abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψω", "的一是不了人我在有他这中大来上国"]
    # made-up words of random letters
    texts = [" ".join("".join(rng.choices(x, k=rng.randint(2, 9))) for _ in range(100)) for x in letters * 20]
    nothing = [F.lit(None).cast("string").alias(c) for c in ("declared", "suffix", "host", "domain")]
    rows = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(-1 - i, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    )
    found = language.identify(rows.select("*", *nothing), language.train_text_model(docs))
    assert found.filter("doc_id < 0 and not kept and language is null").count() == len(texts)
    assert found.filter("doc_id >= 0 and kept").count() > 0.98 * docs.count()


def test_markup_and_host_decide_where_the_text_says_little(spark):
    texts = [("de", "der die das und nicht ein"), ("en", "the of and to in that")] * 30
    model = language.train_text_model(spark.createDataFrame(texts, "lang string, text string"))
    rows = [(i, text, lang, lang, f"www.{lang}.example", f"{lang}.example") for i, (lang, text) in enumerate(texts)]
    rows += [(100, "zq", "de", "de", "www.de.example", "de.example"), (101, "zq", "en", "en", "new.en.example", "en.example"),
             (102, "123 !", "de", "de", None, None), (103, None, None, None, None, None)]
    evidence = spark.createDataFrame(
        rows, "page_id int, text string, declared string, suffix string, host string, domain string"
    )
    found = {r.page_id: (r.language, r.kept) for r in language.identify(evidence, model).collect()}
    assert len(found) == len(rows)
    assert found[100] == ("de", True) and found[101] == ("en", True)
    assert found[102] == found[103] == (None, False)
    assert language.identify(evidence.limit(0), model).count() == 0


def test_allocation_matches_duckdb_and_meets_its_targets(odd_docs, odd_texts, no_docs):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", [(r.doc_id, r.text, r.source) for r in odd_docs.collect()])
    sql = pathlib.Path(starloom.llm.__file__).with_name("source_mixture.sql").read_text()
    got = sorted(map(tuple, mixture.allocate(odd_docs).collect()))
    assert [r[:3] for r in got] == [r[:3] for r in sorted(con.execute(sql).fetchall())]
    assert [r[3] for r in got] == pytest.approx([r[3] for r in sorted(con.execute(sql).fetchall())])
    taken = defaultdict(int)
    for _, size, source_size, target, words in got:
        assert 0 <= words <= 2 * size
        taken[source_size, target] += words
    assert all(abs(words - target) <= 1 for (_, target), words in taken.items())
    assert got == sorted(map(tuple, mixture.allocate(odd_docs, broadcast_rows=0, ranges=4).collect()))
    mixed = mixture.mix(odd_docs)
    assert mixed.columns == odd_docs.columns
    assert mixed.select(F.sum(mixture.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixture.allocate(no_docs).count() == mixture.mix(no_docs).count() == 0


def test_fingerprints_estimate_similarity(spark, odd_texts):
    rng = random.Random(3)
    pairs = []
    for _ in range(200):
        words = [str(rng.random()) for _ in range(300)]
        pairs.append((" ".join(words), " ".join(words[:200] + [str(rng.random()) for _ in range(100)])))
    pairs += [(t, t) for t in odd_texts] + [("", "one"), ("a  B c", "A b\tc")]
    rows = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", likeness(fingerprint("a"), fingerprint("b")).alias("like")
    ).collect()
    errors = []
    for r in rows[:200]:
        one, other = brute.shingles(r.a), brute.shingles(r.b)
        errors.append(r.like - len(one & other) / len(one | other))
    assert abs(sum(errors) / len(errors)) < 0.01 and max(map(abs, errors)) < 0.15
    assert [r.like for r in rows[200:-2]] == [1.0] * len(odd_texts)
    assert [r.like for r in rows[-2:]] == [0.0, 1.0]


def test_hashed_shingles_are_the_sets_of_shingles(odd_texts):
    hashed = [text_shingles(w).tobytes() for w in text_words(pa.array(odd_texts))]
    plain = [brute.shingles(t) for t in odd_texts]
    assert len(set(hashed)) == len(set(plain)) == len(set(zip(hashed, plain)))
    assert [len(h) // 8 for h in hashed] == [len(p) for p in plain]


def test_lookups_beyond_the_broadcast_size_give_the_same_rows(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["a"] * 50 + ["b", None, "c"])], "k string, i int")
    table = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    both = [sorted(map(str, lookup.attach(rows, table, "k", n).collect())) for n in (0, 10)]
    assert both[0] == both[1] and len(both[0]) == 52
    ids = table.select("k")
    for pick in (lookup.keep_listed, lookup.without_listed):
        assert sorted(map(str, pick(rows, ids, 0).collect())) == sorted(map(str, pick(rows, ids, 10).collect()))
