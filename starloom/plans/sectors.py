"""Compact sales sectors of similar size, made by halving areas again and again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import assign_surrogate_keys, materialize_ranged, partition_counts
from starloom.operators.windows import running_total
from starloom.plans.nearest import located

LARGEST_SECTOR = 100
# Areas of up to this many shops are divided to the end within one task.
ROWS_IN_TASK = 100_000


def _halves(places: DataFrame) -> DataFrame:
    """Divide every area at the middle shop along its longer side.

    ``half`` is the way to an area: one character per division, 0 for its
    first part. Areas are cut into slices for ranking, so one may hold all shops.
    """
    box = places.groupBy(F.col("half").alias("__half")).agg(
        F.count(F.lit(1)).alias("n"),
        (F.max("lat") - F.min("lat") >= F.max("lon") - F.min("lon")).alias("by_lat"),
    )
    along = places.join(F.broadcast(box), F.col("half") == F.col("__half")).drop("__half")  # one row per ROWS_IN_TASK shops or so
    along = along.withColumn("at", F.when(F.col("by_lat"), F.col("lat")).otherwise(F.col("lon")))
    ranked = running_total(along, ["half"], ["at", "id"], "n", "total", "position")
    second = F.col("position") > F.ceil(F.col("n") / 2)
    return ranked.select("id", "lat", "lon", F.concat("half", F.when(second, "1").otherwise("0")).alias("half"))


def _divide(area: pd.DataFrame, largest: int) -> Iterator[tuple[str, np.ndarray]]:
    lat, lon, ids = (area[c].to_numpy() for c in ("lat", "lon", "id"))
    waiting = [(area["half"].iloc[0], np.arange(len(area)))]
    while waiting:
        half, rows = waiting.pop()
        if len(rows) <= largest:
            yield half, ids[rows]
            continue
        at = lat[rows] if np.ptp(lat[rows]) >= np.ptp(lon[rows]) else lon[rows]
        rows = rows[np.lexsort((ids[rows], at))]
        middle = (len(rows) + 1) // 2
        waiting += [(half + "0", rows[:middle]), (half + "1", rows[middle:])]


def assign_shop_sectors(shops: DataFrame, largest: int = LARGEST_SECTOR, rows_in_task: int = ROWS_IN_TASK) -> DataFrame:
    """The sector of every shop, numbered from 1; 0 for shops without a usable place.

    Areas are divided until none has more than ``largest`` shops. Neighbouring
    numbers lie close together.
    """
    places = located(shops).select("id", (F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"), F.lit("").alias("half"))
    size = places.count()
    while size > max(rows_in_task, largest):  # halves differ by one shop at most
        places = _halves(places).checkpoint(eager=True)
        size = (size + 1) // 2

    def divide(area: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([pd.DataFrame({"id": ids, "half": half}) for half, ids in _divide(area, largest)])

    placed = places.groupBy("half").applyInPandas(divide, "id bigint, half string").checkpoint(eager=True)
    ordered = materialize_ranged(placed.select(F.col("half").alias("__half")).distinct(), ["__half"])
    numbered = assign_surrogate_keys(ordered, "sector", 0, partition_counts(ordered))
    sectors = placed.join(numbered, F.col("half") == F.col("__half")).select(F.col("id").alias("__id"), "sector")
    return shops.join(sectors, F.col("id") == F.col("__id"), "left").select(
        F.col("id").alias("shop_id"), F.coalesce("sector", F.lit(0)).cast("int").alias("sector_number")
    )
