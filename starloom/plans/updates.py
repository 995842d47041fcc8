"""Bringing stored warehouse rows up to date with the source.

Loads are insert-only, so a row keeps the values it had at first sight. The jobs
here compare stored rows with current ones and overwrite what differs.
Surrogate keys never change, no row is added or removed, and tables without a
difference are not written.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starloom.session import ensure_checkpoint_dir
from starloom.sources.warehouse import Warehouse

# Columns of the order fact that are copied from the source order, by source name.
ORDER_COLUMNS = {
    "delivery_man_id": "delivery_man_id",
    "delivery_man_name": "delivery_man_name",
    "order_date": "order_date",
    "order_delivery_date": "order_delivery_date",
    "net_sales": "net_sales",
    "original_net_sales": "original_net_sales",
    "invoice_number": "invoice_number",
    "vendor_invoice_number": "distributor_invoice_number",
    "order_amount_to_pay": "order_amount_to_pay",
    "amount_paid": "amount_paid",
    "order_status": "order_status",
}

# Natural id and surrogate key of each dimension.
DIMENSIONS = {
    "dim_dist_center": ("dist_center_id", "dist_center_key"),
    "dim_user": ("user_id", None),
    "dim_delivery_man": ("delivery_man_id", None),
    "dim_shop": ("shop_id", "shop_key"),
    "dim_distributor_shop": ("distributor_shop_id", "distributor_shop_key"),
}


def changed_rows(
    stored: DataFrame, current: DataFrame, key: str, columns: Sequence[str], never_cleared: Sequence[str] = ()
) -> DataFrame:
    """Stored rows in which a value of ``columns`` differs, with the current values.

    ``current`` holds one row per ``key``. Values are compared exactly, NULLs as
    equal. Columns in ``never_cleared`` keep their stored value where the
    current one is NULL. Stored rows that ``current`` lacks are not returned.
    """
    now = current.select(F.col(key).alias("__key"), *[F.col(c).alias(f"__now_{c}") for c in columns])
    values = {c: F.coalesce(f"__now_{c}", c) if c in never_cleared else F.col(f"__now_{c}") for c in columns}
    differs = reduce(or_, [~F.col(c).eqNullSafe(value) for c, value in values.items()])
    joined = stored.join(now.hint("merge"), F.col(key) == F.col("__key")).filter(differs)
    return joined.select(*[values.get(c, F.col(c)).alias(c) for c in stored.columns])


def refresh_stored_orders(sources: Mapping[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Give every stored order the values of its current source row.

    The order's key and its dimension keys stay. Returns the rows that changed,
    as stored now.
    """
    ensure_checkpoint_dir(wh.spark)
    current = sources["shop_orders"].select(
        F.col("id").alias("shop_order_id"), *[F.col(a).alias(b) for a, b in ORDER_COLUMNS.items()]
    )
    # Pinned: the update changes the table that these rows are computed from.
    changed = changed_rows(
        wh.read("fact_shop_order"), current, "shop_order_id", list(ORDER_COLUMNS.values())
    ).checkpoint(eager=True)
    wh.update("fact_shop_order", changed, "shop_order_id")
    return changed


@dataclass(frozen=True)
class DimensionUpdate:
    dimension: str
    stored_rows: int
    updated_rows: int
    absent_rows: int


def with_keys_of(wh: Warehouse, fresh: Warehouse) -> DataFrame:
    """Distributor shops of ``fresh`` with the centre and shop keys that ``wh`` has for the same ids."""
    rows = fresh.read("dim_distributor_shop")
    for table in ("dim_dist_center", "dim_shop"):
        natural, key = DIMENSIONS[table]
        own = wh.read(table).select(F.col(natural).alias("__id"), F.col(key).alias("__own"))
        keys = fresh.read(table).join(own, F.col(natural) == F.col("__id")).select(F.col(key).alias("__theirs"), "__own")
        rows = rows.join(keys, F.col(key) == F.col("__theirs"), "left").withColumn(key, F.col("__own"))
        rows = rows.drop("__own", "__theirs")
    return rows


def refresh_stored_dimensions(wh: Warehouse, fresh: Warehouse) -> list[DimensionUpdate]:
    """Give every dimension row of ``wh`` the values it has in ``fresh``, a new load of the current tables.

    Centre and shop keys are translated to those of ``wh``; where the new load
    finds no centre or shop, the stored key stays. Stored rows that the new load
    lacks (``absent_rows``) stay as they are.
    """
    ensure_checkpoint_dir(wh.spark)
    updates = []
    for table, (natural, key) in DIMENSIONS.items():
        stored = wh.read(table)
        linked = table == "dim_distributor_shop"
        current = with_keys_of(wh, fresh) if linked else fresh.read(table)
        columns = [c for c in stored.columns if c not in (natural, key)]
        never_cleared = ("dist_center_key", "shop_key") if linked else ()
        changed = changed_rows(stored, current, natural, columns, never_cleared).checkpoint(eager=True)
        absent = stored.join(current.select(natural), natural, "left_anti").count()
        updates.append(DimensionUpdate(table, stored.count(), changed.count(), absent))
        wh.update(table, changed, natural)
    return updates


def _texts_of_distributor_shops(wh: Warehouse) -> DataFrame:
    """Distributor shops with their centre's source id, which both warehouses share, as text."""
    centres = wh.read("dim_dist_center").select("dist_center_key", F.col("dist_center_id").cast("string"))
    return wh.read("dim_distributor_shop").join(centres, "dist_center_key", "left")


def dimension_drift(wh: Warehouse, fresh: Warehouse) -> DataFrame:
    """Text values of the five dimensions that differ between stored rows and a new load.

    One row per difference (dimension, natural_id, column_name, stored_value,
    current_value). A stored row that the new load lacks gives one row with
    column_name ``*`` and NULL values.
    """
    parts = []
    for table, (natural, _) in DIMENSIONS.items():
        read: Callable[[Warehouse], DataFrame] = (
            _texts_of_distributor_shops if table == "dim_distributor_shop" else lambda w, t=table: w.read(t)
        )
        stored, current = read(wh), read(fresh)
        columns = [f.name for f in stored.schema if isinstance(f.dataType, StringType) and f.name != natural]
        now = current.select(F.col(natural).alias("__key"), F.struct(*columns).alias("__now"))

        def difference(name, old, new):
            return F.struct(F.lit(name).alias("column_name"), old.alias("stored_value"), new.alias("current_value"))

        nothing = F.lit(None).cast("string")
        every = F.filter(
            F.array(*[difference(c, F.col(c), F.col("__now")[c]) for c in columns]),
            lambda d: ~d["stored_value"].eqNullSafe(d["current_value"]),
        )
        found = F.when(F.col("__key").isNull(), F.array(difference("*", nothing, nothing))).otherwise(every)
        joined = stored.join(now, F.col(natural) == F.col("__key"), "left")
        parts.append(
            joined.select(
                F.lit(table).alias("dimension"), F.col(natural).cast("string").alias("natural_id"), F.inline(found)
            )
        )
    return reduce(DataFrame.unionByName, parts)
