"""Proposing the missing link between a distributor's record of a shop and the shop itself."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import spaced_name_key
from starloom.functions.typing_errors import typing_error_keys
from starloom.session import ensure_checkpoint_dir


def _keys(names: DataFrame) -> DataFrame:
    return names.select("name_id", F.explode(typing_error_keys("name")).alias("key"))


def one_error_apart(names: DataFrame, others: DataFrame) -> DataFrame:
    """Pairs (``name_id``, ``other_id``) of names that one inserted, deleted or replaced character tells apart.

    Both tables hold one row per name (``name_id``, ``name``). Names meet through
    shared keys, which travel without the names, and are then compared in full.
    """
    met = _keys(names).join(_keys(others).withColumnRenamed("name_id", "other_id"), "key")
    pairs = met.select("name_id", "other_id").distinct()
    both = pairs.join(names, "name_id").join(others.toDF("other_id", "other_name"), "other_id")
    return both.filter(F.levenshtein("name", "other_name", 1) == 1).select("name_id", "other_id")


def suggest_shop_links(sources: Mapping[str, DataFrame]) -> DataFrame:
    """A source shop for every distributor shop without one whose name is that of a shop, or nearly.

    Names are compared without regard to case and stray spaces. An equal name is
    preferred (``edits`` 0) to one with a single typing error (1). ``candidates``
    counts the shops with such a name; the smallest of their ids is suggested.
    """
    shops = sources["shops"]
    ensure_checkpoint_dir(shops.sparkSession)
    ds = sources["distributor_shops"]
    ids = shops.select(F.col("id").alias("__id"))
    unlinked = ds.join(ids, ds["shop_id"] == F.col("__id"), "left_anti").select(
        F.col("id").alias("distributor_shop_id"), spaced_name_key("shop_name").alias("name")
    )
    # Everything below works on distinct names; many shops share one.
    known = (
        shops.groupBy(spaced_name_key("shop_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("candidates"), F.min("id").alias("suggested_shop_id"))
        .filter("name != ''")
        .checkpoint(eager=True)
    )
    equal = known.withColumn("edits", F.lit(0))
    open_names = unlinked.filter("name != ''").select("name").distinct().join(known, "name", "left_anti")
    # A 64-bit hash would do in practice; two of them leave no doubt.
    name_id = F.struct(F.xxhash64("name"), F.xxhash64(F.reverse("name")))
    pairs = one_error_apart(
        open_names.select(name_id.alias("name_id"), "name"), known.select(name_id.alias("name_id"), "name")
    )
    near = (
        pairs.join(known.withColumn("other_id", name_id), "other_id")
        .groupBy("name_id")
        .agg(F.sum("candidates").alias("candidates"), F.min("suggested_shop_id").alias("suggested_shop_id"))
        .join(open_names.withColumn("name_id", name_id), "name_id")
        .withColumn("edits", F.lit(1))
    )
    found = equal.unionByName(near.select(*equal.columns))
    return unlinked.join(found, "name").select("distributor_shop_id", "edits", "candidates", "suggested_shop_id")
