"""Language identification without labels, without rows and beside columns of its own names."""

from pyspark.sql import functions as F

from starloom.llm import language
from starloom.llm.jobs import document_evidence


def _texts(spark):
    rows = [(i, *pair) for i, pair in enumerate([("the cat and the dog " * 9, "en"), ("der Hund und die Katze " * 9, "de")] * 8)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit("s"))


def test_without_labels_every_row_stays_without_a_language(spark, no_docs):
    docs = _texts(spark).withColumn("lang", F.lit(None).cast("string"))
    model = language.train_text_model(docs)
    got = language.identify(document_evidence(docs), model).collect()
    assert [(r.language, r.kept) for r in got] == [(None, True)] * 16
    assert language.identify(document_evidence(no_docs), model).count() == 0
    known = language.train_text_model(_texts(spark))
    assert language.identify(document_evidence(no_docs), known).count() == 0


def test_columns_with_names_used_inside_are_returned(spark):
    docs = _texts(spark)
    extra = {c: F.lit(7) for c in ("share", "wording", "posterior", "row", "s0", "language")}
    evidence = document_evidence(docs).withColumns(extra)
    got = language.identify(evidence, language.train_text_model(docs)).orderBy("doc_id").collect()
    assert [r.language for r in got] == ["en", "de"] * 8
    assert {(r.share, r.wording, r.posterior, r.row, r.s0) for r in got} == {(7,) * 5}
