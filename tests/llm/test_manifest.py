"""The hash tree over rows against a plain version, and what a changed row does to it."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starloom.llm import manifest


def _written(*values):
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def _h(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def _tree(leaves):
    """Root and each leaf's siblings."""
    proofs, members, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        above, joined = [], []
        for i in range(0, len(nodes), 2):
            run = nodes[i : i + 2]
            for k in range(len(run)):
                for leaf in members[i + k]:
                    proofs[leaf] += run[:k] + run[k + 1 :]
            above.append(_h(*run))
            joined.append(sum(members[i : i + 2], []))
        nodes, members = above, joined
    return nodes[0], proofs


def _plain(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _h(_written(*r)))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_tree([_h(_written(*r)) for r in groups[g]]) for g in order]
    root, outer = _tree([t[0] for t in trees])
    return root, [
        (row[0], _h(_written(*row)), subroot, _h(*proof, *above))
        for g, (subroot, proofs), above in zip(order, trees, outer)
        for row, proof in zip(groups[g], proofs)
    ]


def _built(docs):
    rows = docs.withColumn("leaf", manifest.row_digest("doc_id", "lang", "text"))
    return manifest.build_manifest(rows, "leaf", "lang", "doc_id")


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_manifest_matches_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 1 << levels)
    rows = [(i, ["é", None, "en", "one"][(i > 20) + (i > 25) + (i > 57)], "t" * (i % 5) or None) for i in range(59)]
    rows += [(None, "en", ""), (None, "en", "x"), (7, "é", "again"), (7, "é", "again")]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3)
    got = _built(docs).select(
        "doc_id", *[F.lower(F.hex(c)) for c in ("leaf", "subroot")], F.lower(F.hex(manifest.witness_digest())), F.lower(F.hex("root"))
    ).collect()
    root, want = _plain(rows)
    assert {r[4] for r in got} == {root}
    assert sorted(map(repr, (tuple(r)[:4] for r in got))) == sorted(map(repr, want))


def test_changed_rows_miss_the_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("lang"), F.lit("t").alias("text"))
    now = _built(docs).withColumn("text", F.when(F.col("doc_id") == 4, "T").otherwise(F.col("text")))
    folded = manifest.folded(manifest.row_digest("doc_id", "lang", "text"))
    assert [r.doc_id for r in now.filter(folded != F.col("root")).collect()] == [4]


def test_manifest_of_nothing_of_one_row_and_of_clashing_columns(spark, no_docs):
    assert manifest.build_manifest(no_docs.withColumn("leaf", F.lit(b"")), "leaf", "source", "doc_id").count() == 0
    one = spark.createDataFrame([(1, "en", "t", 3, 4)], "doc_id bigint, lang string, text string, tree int, position int")
    (row,) = _built(one).collect()
    assert (row.leaf, row.leaf, [], 3, 4) == (row.subroot, row.root, row.witness, row.tree, row.position)
