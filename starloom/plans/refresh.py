"""The warehouse refresh: every load in dependency order, with a load audit.

Steps write in a fixed order. A step starts as soon as the tables it reads are
complete, so independent steps work out their rows side by side; each then waits
for the steps before it to finish before it writes. The first failure stops the
run: earlier writes stay, later steps write nothing, the failed step is recorded
in the audit, the audit is written, and the failure is raised. Rerunning
completes the warehouse, because every load appends only unseen ids.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.incremental import LoadResult
from starloom.plans import warehouse as loads
from starloom.sources.schemas import AUDIT_SCHEMA, LOAD_AUDIT_SCHEMA
from starloom.sources.tables import snapshot
from starloom.sources.warehouse import Warehouse

AUDIT_TABLE = "load_audit"


def _repair(sources, wh) -> LoadResult:
    result, _ = loads.repair_distributor_shop_keys(sources, wh)
    return result


# (step, table written, load). Dimensions before facts; the repair after the
# distributor-shop load; payments after orders and delivery men.
STEPS: tuple[tuple[int, str, Callable[[Mapping[str, DataFrame], Warehouse], LoadResult]], ...] = (
    (1, "dim_dist_center", loads.load_dim_dist_center),
    (2, "dim_user", loads.load_dim_user),
    (3, "dim_delivery_man", loads.load_dim_delivery_man),
    (4, "dim_shop", loads.load_dim_shop),
    (5, "dim_distributor_shop", loads.load_dim_distributor_shop),
    (6, "dim_distributor_shop", _repair),
    (7, "fact_shop_order", loads.load_fact_shop_order),
    (8, "fact_shop_transaction", loads.load_fact_shop_transaction),
)

# Earlier steps whose tables a step reads. The key repair changes no column that
# the order fact takes from the distributor shops.
READS: dict[int, tuple[int, ...]] = {5: (1, 2, 4), 6: (4, 5), 7: (1, 4, 5), 8: (3, 7)}


@dataclass(frozen=True)
class StepAudit:
    step: int
    table_name: str
    rows_written: int
    status: str
    seconds: float = 0.0


class RefreshFailed(RuntimeError):
    """A refresh step failed; ``audit`` holds the steps that ran."""

    def __init__(self, message: str, audit: list[StepAudit]):
        super().__init__(message)
        self.audit = audit


def refresh(
    sources: Mapping[str, DataFrame],
    wh: Warehouse,
    steps: Iterable[tuple[int, str, Callable]] = STEPS,
    run_id: str | None = None,
) -> list[StepAudit]:
    """Run the loads and return (and store) the per-step audit, in step order.

    A step's seconds include its wait for the writes of earlier steps.
    """
    run_id = run_id or uuid.uuid4().hex
    steps = list(steps)
    started: dict[int, float] = {}
    running: dict[int, Future[StepAudit]] = {}

    def run(step: int, table: str, load: Callable, earlier: dict[int, Future[StepAudit]]) -> StepAudit:
        def finished(needed: Iterable[int]) -> None:
            for s in needed:
                if s in earlier:
                    earlier[s].result()  # raises if that step failed

        finished(READS.get(step, ()))
        started[step] = time.monotonic()
        result = load(sources, wh.in_turn(lambda: finished(earlier)))
        return StepAudit(step, table, result.rows_written, "ok", time.monotonic() - started[step])

    audit: list[StepAudit] = []
    try:
        with ThreadPoolExecutor(max(1, len(steps))) as pool:
            for step, table, load in steps:
                running[step] = pool.submit(inheritable_thread_target(wh.spark)(run), step, table, load, dict(running))
        for step, table, _ in steps:
            try:
                audit.append(running[step].result())
            except Exception as exc:
                audit.append(StepAudit(step, table, 0, "failed", time.monotonic() - started[step]))
                raise RefreshFailed(f"refresh stopped at step {step} ({table}): {exc}", audit) from exc
    finally:
        write_audit(wh, run_id, audit)
    return audit


def write_audit(wh: Warehouse, run_id: str, audit: list[StepAudit]) -> None:
    if not audit:
        return
    rows = [(run_id, a.step, a.table_name, a.rows_written, a.status, float(a.seconds)) for a in audit]
    df = wh.spark.createDataFrame(rows, LOAD_AUDIT_SCHEMA).coalesce(1)
    df.write.mode("append").parquet(wh.path(AUDIT_TABLE))


def audit_frame(spark: SparkSession, audit: list[StepAudit]) -> DataFrame:
    return spark.createDataFrame(
        [(a.step, a.table_name, a.rows_written, a.status) for a in audit], AUDIT_SCHEMA
    )


def run_snapshots(
    sources: Mapping[str, DataFrame],
    wh: Warehouse,
    cutoffs: Iterable[dt.date | dt.datetime | None],
) -> list[tuple[object, list[StepAudit]]]:
    """Refresh once per cutoff, in order, on top of the same warehouse.

    ``None`` stands for the full tables. This is what a scheduled warehouse
    sees: each run loads the rows that appeared since the previous one, plus
    rows deferred earlier whose parents have now arrived.
    """
    out = []
    for cutoff in cutoffs:
        view = sources if cutoff is None else snapshot(sources, cutoff)
        out.append((cutoff, refresh(view, wh)))
    return out


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of months from ``first`` to ``last`` inclusive."""
    out, y, m = [], first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def warehouse_row_counts(wh: Warehouse, tables: Iterable[str]) -> dict[str, int]:
    return {t: wh.read(t).count() for t in tables}


def stored_ids(wh: Warehouse, table: str, key: str) -> DataFrame:
    return wh.read(table).select(F.col(key))
