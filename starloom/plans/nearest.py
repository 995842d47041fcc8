"""The nearest shop that still orders, for every shop that does not.

Places are points on a sphere in three dimensions, so neither the poles nor the
180th meridian need care. Space is cut into cubes; all points within one edge of
a place lie in its cube or the 26 around it. Places whose nearest neighbour is
not certain yet look again with edges twice as long.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir
from starloom.sources.tables import ntz_literal

EARTH_RADIUS_M = 6_371_000.0
FIRST_EDGE_M = 2_000.0


def located(shops: DataFrame) -> DataFrame:
    """Shops with a usable place: NULL, NaN, out of range and exactly (0, 0) are none."""
    inside = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return shops.filter(inside & ~((F.col("lat") == 0) & (F.col("lon") == 0)))


def distance_m(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Great-circle distance in whole metres."""
    up, along = F.radians(other_lat - lat) / 2, F.radians(other_lon - lon) / 2
    h = F.pow(F.sin(up), F.lit(2)) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * F.pow(F.sin(along), F.lit(2))
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))).cast("bigint")


def _cube(lat: str, lon: str, edge: float) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    axes = (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))
    return [F.floor(x * EARTH_RADIUS_M / edge).cast("int") for x in axes]


def nearest_place(places: DataFrame, targets: DataFrame, first_edge: float = FIRST_EDGE_M) -> DataFrame:
    """For each of ``places`` (lat, lon) the smallest (distance_m, id) among ``targets`` (id, lat, lon).

    Empty without places or targets.
    """
    ensure_checkpoint_dir(places.sparkSession)
    # Of shops at one point, the smallest id is always preferred.
    targets = targets.groupBy(F.col("lat").alias("t_lat"), F.col("lon").alias("t_lon")).agg(F.min("id").alias("id"))
    targets = targets.checkpoint(eager=True)
    left = places.select("lat", "lon").distinct().checkpoint(eager=True)
    if targets.isEmpty() or left.isEmpty():
        return left.limit(0).withColumn("nearest", F.struct(F.lit(0).cast("bigint").alias("m"), F.lit(0).cast("bigint").alias("id")))
    found, edge = None, first_edge
    around = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    while not left.isEmpty():
        cells = left.select("lat", "lon", *[c.alias(n) for c, n in zip(_cube("lat", "lon", edge), "xyz")])
        for axis in "xyz":
            cells = cells.withColumn("d", F.explode(around)).withColumn(axis, F.col(axis) + F.col("d")).drop("d")
        placed = targets.select("*", *[c.alias(n) for c, n in zip(_cube("t_lat", "t_lon", edge), "xyz")])
        met = cells.join(placed, ["x", "y", "z"]).groupBy("lat", "lon").agg(
            F.min(F.struct(distance_m(*map(F.col, ("lat", "lon", "t_lat", "t_lon"))).alias("m"), "id")).alias("nearest")
        )
        # Anything nearer, or as near after rounding, would lie within one edge.
        sure = met.filter(F.col("nearest.m") + 1 <= edge) if edge < 2 * EARTH_RADIUS_M else met
        sure = sure.checkpoint(eager=True)
        found = sure if found is None else found.unionByName(sure)
        left = left.join(sure, ["lat", "lon"], "left_anti").checkpoint(eager=True)
        edge *= 2
    return found


def nearest_active_shop(sources: Mapping[str, DataFrame], days: int = 90) -> DataFrame:
    """For each shop without an order in the last ``days``, the nearest one that has one."""
    orders = sources["shop_orders"]
    latest = orders.agg(F.max("order_date").alias("latest")).first()["latest"]
    since = ntz_literal(latest - dt.timedelta(days=days)) if latest else F.lit(None).cast("timestamp_ntz")
    recent = orders.filter(F.col("order_date") >= since).select(F.col("shop_id").alias("id")).distinct()
    shops = located(sources["shops"]).select("id", "lat", "lon")
    idle = shops.join(recent, "id", "left_anti")
    nearest = nearest_place(idle, shops.join(recent, "id", "left_semi"))
    return idle.join(nearest, ["lat", "lon"]).select(
        F.col("id").alias("shop_id"), F.col("nearest.id").alias("nearest_shop_id"), F.col("nearest.m").alias("distance_m")
    )
