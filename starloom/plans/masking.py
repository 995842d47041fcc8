"""A copy of the warehouse that shows who did what, but not who they are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.sources.warehouse import Warehouse

# Columns that name a person or lead to one.
PERSONAL_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_user": ("first_name", "last_name", "username", "national_id"),
    "dim_delivery_man": ("first_name", "last_name"),
    "dim_shop": ("national_id", "rso_name"),
    "dim_distributor_shop": ("rso_name",),
    "fact_shop_order": ("delivery_man_name",),
    "fact_shop_transaction": ("sender_contact_no", "deliveryman_name"),
}

HASH_BLOCK = 64  # bytes that SHA-256 takes at a time


def token(column: str, secret: bytes) -> Column:
    """The HMAC-SHA-256 of a text column in hex; NULL stays NULL.

    Equal values get equal tokens wherever they stand. Without the secret a
    token can neither be read nor worked out from a guessed value.
    """
    key = (secret if len(secret) <= HASH_BLOCK else hashlib.sha256(secret).digest()).ljust(HASH_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.col(column).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def publish_masked(wh: Warehouse, copy: Warehouse, secret: bytes) -> None:
    """Write every table of ``wh`` to ``copy``, with tokens for personal values.

    Publishing again replaces the copy's tables; with the same secret, people
    keep their tokens. The secret is not written to the copy, but Spark's event
    log shows query plans that contain it, so keep that log as private.
    """
    if len(secret) < 16:
        raise ValueError("a secret of fewer than 16 bytes can be guessed")
    for table in wh.schemas:
        masked = {c: token(c, secret) for c in PERSONAL_COLUMNS.get(table, ())}
        copy.replace(table, wh.read(table).withColumns(masked) if masked else wh.read(table))


def masked_columns(copy: Warehouse) -> DataFrame:
    """Per masked column, the rows that have a token and the number of different ones."""
    out = None
    for table, columns in PERSONAL_COLUMNS.items():
        counts = [F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled_values"), F.countDistinct(c).alias("distinct_values")) for c in columns]
        rows = copy.read(table).agg(F.array(*counts).alias("c")).select(F.lit(table).alias("table_name"), F.inline("c"))
        out = rows if out is None else out.unionByName(rows)
    return out
