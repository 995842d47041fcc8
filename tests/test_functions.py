import datetime as dt

from pyspark.sql import functions as F

from starloom.functions import (
    EXCLUDED_DISTRIBUTOR_PATTERNS,
    contains_any,
    date_key,
    first_pattern,
    full_name,
    is_paid,
    spaced_name_key,
    text_key,
)


def test_excluded_distributor_names(spark):
    df = spark.createDataFrame(
        [("Acme Tech",), ("biotech",), (None,), ("Acme",), ("SMART TECH",), ("x fjjdhrefc y",), ("demo test distributor",)],
        "name string",
    )
    kept = df.filter(F.col("name").isNotNull() & ~contains_any("name", EXCLUDED_DISTRIBUTOR_PATTERNS))
    assert [r.name for r in kept.collect()] == ["Acme"]


def test_first_pattern_follows_list_order(spark):
    df = spark.createDataFrame([("Tech Test Distributor",), ("QA fjjdhrefc",), ("Acme",)], "name string")
    got = [r.r for r in df.select(first_pattern("name", EXCLUDED_DISTRIBUTOR_PATTERNS).alias("r")).collect()]
    assert got == ["Tech", "fjjdhrefc", None]


def test_date_key_is_eight_digit_text(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 12, 30, 23, 59, 59),), (None,), (dt.datetime(1900, 1, 1),)], "ts timestamp_ntz"
    )
    assert [r.k for r in df.select(date_key("ts").alias("k")).collect()] == ["20241230", None, "19000101"]


def test_full_name_propagates_null(spark):
    df = spark.createDataFrame([("A", None), ("A", ""), ("A", "B"), (None, "B")], "f string, l string")
    assert [r.n for r in df.select(full_name("f", "l").alias("n")).collect()] == [None, "A ", "A B", None]


def test_paid_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Paid",), ("PAID ",), (" Paid",), ("Pending",), (None,), ("paid",)], "s string")
    got = [r.s for r in df.filter(is_paid("s")).collect()]
    assert got == ["Paid", "PAID ", "paid"]


def test_text_key_keeps_leading_spaces(spark):
    df = spark.createDataFrame([("AbC  ",), ("  abc",), ("abc",)], "s string")
    assert [r.k for r in df.select(text_key("s").alias("k")).collect()] == ["abc", "  abc", "abc"]


def test_spaced_name_key_collapses_inner_runs(spark):
    df = spark.createDataFrame([(" Ali   Khan ",), ("ali khan",)], "s string")
    keys = {r.k for r in df.select(spaced_name_key("s").alias("k")).collect()}
    assert keys == {"ali khan"}
