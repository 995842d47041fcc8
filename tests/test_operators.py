import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.components import connected_groups
from starloom.operators.delta import new_rows
from starloom.operators.keys import (
    ConflictingKeys,
    assign_surrogate_keys,
    check_single_resolution,
    materialize_ranged,
    partition_counts,
    repair_keys,
    stale_keys,
)
from starloom.operators.skew import skew_join
from starloom.operators.windows import previous_value, running_total, top_n_per_group


def test_new_rows_is_not_exists(spark):
    src = spark.createDataFrame([(1,), (2,), (2,), (None,)], "id bigint")
    tgt = spark.createDataFrame([(1,), (None,)], "k bigint")
    got = sorted(new_rows(src, tgt, "id", "k").collect(), key=lambda r: (r.id is None, r.id or 0))
    assert [r.id for r in got] == [2, 2, None]


def test_new_rows_does_not_broadcast_stored_keys(spark, tmp_root, capsys):
    spark.range(200_000).write.parquet(f"{tmp_root}/stored")  # far fewer bytes in files than in memory
    stored = spark.read.parquet(f"{tmp_root}/stored")
    new_rows(spark.range(10).toDF("k"), stored, "k", "id").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def _keys(spark, ids, partitions, base=0):
    df = spark.createDataFrame([(i, f"v{i}") for i in ids], "id bigint, v string")
    pinned = materialize_ranged(df, ["id"], partitions)
    counts = partition_counts(pinned)
    return {r.id: r.k for r in assign_surrogate_keys(pinned, "k", base, counts).collect()}


def test_surrogate_keys_rank_natural_keys_from_base(spark):
    ids = random.Random(7).sample(range(10_000), 500)
    keys = _keys(spark, ids, 5, base=100)
    assert sorted(keys.values()) == list(range(101, 601))
    assert [keys[i] for i in sorted(ids)] == list(range(101, 601))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.integers(0, 1_000_000), min_size=1, max_size=200, unique=True), st.integers(1, 9))
def test_surrogate_keys_do_not_depend_on_partitioning(spark, ids, partitions):
    assert _keys(spark, ids, partitions) == _keys(spark, ids, 3)


def test_repair_never_clears_and_reports_changes(spark):
    # stored / resolved: NULL/7, 5/7, 7/7, 5/none, NULL/none
    stored = spark.createDataFrame(
        [(1, None, "a"), (2, 5, "b"), (3, 7, "c"), (4, 5, "d"), (5, None, "e")], "id bigint, key bigint, other string"
    )
    resolved = spark.createDataFrame([(1, 7), (2, 7), (3, 7)], "id bigint, key bigint")
    changes = stale_keys(stored, resolved, "id", "key")
    assert sorted((r.id, r.previous, r.current) for r in changes.collect()) == [(1, None, 7), (2, 5, 7)]
    repaired = repair_keys(stored, changes, "id", "key")
    assert sorted((r.id, r.key, r.other) for r in repaired.collect()) == [
        (1, 7, "a"), (2, 7, "b"), (3, 7, "c"), (4, 5, "d"), (5, None, "e")
    ]


def test_conflicting_resolution_fails(spark):
    resolved = spark.createDataFrame([(1, 7), (1, 8), (2, 3)], "id bigint, key bigint")
    with pytest.raises(ConflictingKeys):
        check_single_resolution(resolved, "id", "key")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, how):
    rng = random.Random(3)
    left_rows = [(rng.choice(["hot"] * 8 + ["a", "b", "c", None]), i) for i in range(400)]
    left = spark.createDataFrame(left_rows, "k string, i int")
    right = spark.createDataFrame([("hot", 1), ("hot", 2), ("a", 3), ("z", 4), (None, 5)], "rk string, j int")
    plain = left.join(right, left["k"] == right["rk"], how)
    split = skew_join(left, right, "k", "rk", how)
    assert sorted(map(tuple, plain.collect()), key=str) == sorted(map(tuple, split.collect()), key=str)


def test_skew_join_does_not_broadcast_a_side_that_repeating_makes_large(spark, capsys):
    left = spark.range(10).select(F.col("id").alias("k"))
    right = spark.range(1_000_000).select(F.col("id").alias("rk"))  # 8 MB once, over the bound 16 times
    skew_join(left, right, "k", "rk", "left").explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def _payments(spark, n=600):
    rng = random.Random(11)
    rows = []
    for i in range(n):
        code = "hot" if rng.random() < 0.5 else rng.choice(["a", "b", "c"])
        day = rng.randint(1, 5)
        rows.append((i, code, f"2024-01-0{day} {rng.randint(0, 23):02d}:00:00", rng.choice([None, 1.5, 2.0, 10.25])))
    df = spark.createDataFrame(rows, "id bigint, code string, ts string, amount double")
    return df.withColumn("ts", F.col("ts").cast("timestamp_ntz"))


def test_running_total_equals_whole_group_window(spark):
    df = _payments(spark)
    got = running_total(df, ["code"], ["ts", "id"], "amount", "total", "seq", partitions=7)
    w = Window.partitionBy("code").orderBy("ts", "id")
    want = df.select(
        "id",
        F.sum(F.coalesce("amount", F.lit(0.0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.row_number().over(w).alias("seq"),
    )
    a = {r.id: (round(r.total, 6), r.seq) for r in got.select("id", "total", "seq").collect()}
    b = {r.id: (round(r.total, 6), r.seq) for r in want.collect()}
    assert a == b


def test_previous_value_equals_lag(spark):
    df = _payments(spark)
    got = previous_value(df, ["code"], ["ts", "id"], "ts", "prev", "seq", partitions=7)
    w = Window.partitionBy("code").orderBy("ts", "id")
    want = df.select("id", F.lag("ts").over(w).alias("prev"), F.row_number().over(w).alias("seq"))
    assert {r.id: (r.prev, r.seq) for r in got.select("id", "prev", "seq").collect()} == {
        r.id: (r.prev, r.seq) for r in want.collect()
    }


def test_top_n_equals_single_window(spark):
    rng = random.Random(5)
    rows = [(rng.randint(1, 4), i, rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_n_per_group(df, ["g"], order, 10, buckets=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).filter("rank <= 10")
    assert sorted(map(tuple, got.select("g", "rank", "id").collect())) == sorted(
        map(tuple, want.select("g", "rank", "id").collect())
    )


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for tag in (1, 2):
        first = {}
        for r in rows:
            v = r[tag]
            if v is None:
                continue
            if v in first:
                a, b = find(first[v]), find(r[0])
                parent[max(a, b)] = min(a, b)
            else:
                first[v] = r[0]
    return {r[0]: find(r[0]) for r in rows}


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", "d", None]), st.sampled_from(["x", "y", "z", None])), min_size=1, max_size=30))
def test_connected_groups_match_union_find(spark, pairs):
    rows = [(i, c, n) for i, (c, n) in enumerate(pairs)]
    df = spark.createDataFrame(rows, "id bigint, c string, n string")
    got = connected_groups(df, "id", [("c", F.col("c")), ("n", F.col("n"))])
    assert {r.id: r.group_id for r in got.collect()} == _union_find(rows)


def test_connected_groups_long_chain(spark):
    # shop i shares a code with i+1 when i is even and a national id when odd
    rows = [(i, f"c{i // 2}", f"n{(i + 1) // 2}") for i in range(64)]
    df = spark.createDataFrame(rows, "id bigint, c string, n string")
    got = connected_groups(df, "id", [("c", F.col("c")), ("n", F.col("n"))])
    assert {r.group_id for r in got.collect()} == {0}


def test_components_of_a_chain_numbered_backwards_settle_quickly(spark, monkeypatch):
    import starloom.operators.components as comp

    rounds = []
    unsettled = comp._unsettled
    monkeypatch.setattr(comp, "_unsettled", lambda edges: rounds.append(1) or unsettled(edges))
    ids = [0, *range(299, 0, -1)]
    chain = spark.createDataFrame(list(zip(ids, ids[1:])), "a bigint, b bigint")
    got = comp.connected_components(chain).collect()
    assert {r.node for r in got} == set(ids)
    assert {r.component for r in got} == {0}
    assert len(rounds) <= 15


def test_components_are_the_same_with_many_links(spark, monkeypatch):
    import starloom.operators.components as comp

    links = spark.range(60).selectExpr("id * 7 % 50 a", "id % 13 b")
    few = sorted(map(tuple, comp.connected_components(links).collect()))
    monkeypatch.setattr(comp, "BROADCAST_EDGES", 0)
    assert sorted(map(tuple, comp.connected_components(links).collect())) == few


def test_components_without_links(spark):
    from starloom.operators.components import connected_components

    odd = spark.createDataFrame([(1, 1), (None, 2), (3, None)], "a bigint, b bigint")
    assert connected_components(odd).count() == 0


def test_shop_groups_on_real_shops(spark, sf01):
    from starloom.functions import text_key
    from starloom.plans.shops import shop_owner_groups
    from starloom.sources.tables import read_sources

    s = read_sources(spark, sf01)
    got = {r.shop_id: (r.group_id, r.group_size) for r in shop_owner_groups(s).collect()}
    rows = [
        (r.id, r.c, r.n)
        for r in s["shops"].select("id", text_key("shop_code").alias("c"), text_key("national_id").alias("n")).collect()
    ]
    want = _union_find(rows)
    sizes = {}
    for g in want.values():
        sizes[g] = sizes.get(g, 0) + 1
    assert got == {i: (g, sizes[g]) for i, g in want.items()}


def test_running_total_keeps_null_groups(spark):
    df = _payments(spark).withColumn("code", F.when(F.col("code") == "a", F.lit(None)).otherwise(F.col("code")))
    got = running_total(df, ["code"], ["ts", "id"], "amount", "total", "seq", partitions=5)
    assert got.count() == df.count()
    w = Window.partitionBy("code").orderBy("ts", "id")
    want = df.select("id", F.row_number().over(w).alias("seq"))
    assert {r.id: r.seq for r in got.select("id", "seq").collect()} == {r.id: r.seq for r in want.collect()}


def test_connected_groups_with_a_giant_group(spark):
    rows = [(i, f"c{i}", "shared" if i % 3 else f"n{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, c string, n string")
    got = connected_groups(df, "id", [("c", F.col("c")), ("n", F.col("n"))])
    assert {r.id: r.group_id for r in got.collect()} == _union_find(rows)
