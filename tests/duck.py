"""Running the DuckDB SQL shipped beside the queries, and comparing results."""

from __future__ import annotations

import decimal
from pathlib import Path

import duckdb

import starloom.plans

SQL_DIR = Path(starloom.plans.__file__).parent
SOURCE_TABLES = (
    "principals", "distributors", "dist_centers", "users", "user_roles", "shops",
    "distributor_shops", "shop_orders", "shop_order_transactions",
    *(f"{t}_history" for t in ("distributors", "dist_centers", "users", "shops", "distributor_shops")),
)


def duckdb_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def duckdb_over(source_dir: str):
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def normalised(rows):
    return _sorted([tuple(_norm(v) for v in r) for r in rows])


def compare(df, con, sql):
    """(columns equal, spark rows, duckdb rows), rows normalised and sorted."""
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return df.columns == cols, normalised(df.collect()), normalised(res.fetchall())
