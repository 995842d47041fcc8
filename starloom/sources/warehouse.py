"""Warehouse tables stored as Parquet folders under one root.

Loads append new rows. Rewrites (key repairs, updates of stored rows) write new
files beside the old ones and then record which of them count; until that last,
small write readers see the table as it was.
"""

from __future__ import annotations

import copy
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from starloom.sources.schemas import WAREHOUSE_SCHEMAS


# Which folders hold each rewritten table, one row per rewrite. ``replaced`` is
# NULL where the folder holds the whole table; otherwise the folder is read
# beside the earlier ones, without the files named there.
VERSIONS = "table_versions"
VERSIONS_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("version", LongType()),
        StructField("folder", StringType()),
        StructField("replaced", ArrayType(StringType())),
    ]
)


@dataclass(frozen=True)
class TableFiles:
    """Where a table's current rows lie: all files of ``folders`` but those named in ``replaced``."""

    version: int
    folders: tuple[str, ...]
    replaced: tuple[str, ...] = ()

    def rewritten(self, version: int, folder: str, replaced: list[str] | None) -> TableFiles:
        if replaced is None:
            return TableFiles(version, (folder,))
        return TableFiles(version, (*self.folders, folder), (*self.replaced, *replaced))


class ColumnMismatch(ValueError):
    """Raised when rows to append do not carry exactly the table's columns."""


def check_columns(df: DataFrame, schema: StructType, table: str) -> None:
    """Fail unless ``df`` has the declared column names and types, in order.

    A Parquet folder accepts any columns on append, and a missing nullable
    column would silently become NULL, so names are compared before writing.
    """
    want = [(f.name, f.dataType) for f in schema.fields]
    got = [(f.name, f.dataType) for f in df.schema.fields]
    if [n for n, _ in want] != [n for n, _ in got]:
        missing = [n for n, _ in want if n not in df.columns]
        extra = [n for n, _ in got if n not in schema.names]
        raise ColumnMismatch(
            f"{table}: columns {[n for n, _ in got]} do not match {[n for n, _ in want]}"
            f" (missing {missing}, unexpected {extra})"
        )
    bad = [(n, str(g), str(w)) for (n, w), (_, g) in zip(want, got) if w != g]
    if bad:
        raise ColumnMismatch(f"{table}: column types differ from the declared ones: {bad}")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A typed frame with no rows that the optimizer knows is empty.

    Joins against it are removed at planning time (an anti-join against an
    empty target keeps the source as it is, with no shuffle).
    """
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


class Warehouse:
    """A set of warehouse tables, each a Parquet folder ``<root>/<table>``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, StructType] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = dict(WAREHOUSE_SCHEMAS if schemas is None else schemas)
        self._rewritten: dict[str, TableFiles] = {}
        self._log_read = threading.Event()
        self._log_lock = threading.RLock()
        self._turn: Callable[[], object] = lambda: None

    def in_turn(self, turn: Callable[[], object]) -> Warehouse:
        """The same warehouse, whose writes first wait for ``turn`` to return."""
        other = copy.copy(self)  # shares the log of rewrites
        other._turn = turn
        return other

    def path(self, table: str) -> str:
        """The folder that takes the table's new rows."""
        return self._files(table).folders[0]

    def _files(self, table: str) -> TableFiles:
        """The table's current files.

        The log is read once per instance: a rewrite by another session is seen
        by warehouses opened after it.
        """
        first = TableFiles(0, (f"{self.root}/{table}",))
        if table not in self.schemas:
            return first
        with self._log_lock:
            if not self._log_read.is_set():
                log = self._read((f"{self.root}/{VERSIONS}",), VERSIONS_SCHEMA)
                rows = log.collect() if log is not None else []  # one row per rewrite ever made
                for r in sorted(rows, key=lambda r: r["version"]):
                    self._note(r["table_name"], r["version"], r["folder"], r["replaced"])
                self._log_read.set()
            return self._rewritten.get(table, first)

    def _note(self, table: str, version: int, folder: str, replaced: list[str] | None) -> None:
        before = self._rewritten.get(table, TableFiles(0, (f"{self.root}/{table}",)))
        self._rewritten[table] = before.rewritten(version, f"{self.root}/{folder}", replaced)

    def _open(self, table: str) -> DataFrame | None:
        """The table's rows, or None when its folder does not exist yet.

        Only a missing folder counts as an empty table; any other read error
        is raised, so an unreadable target never makes every source row look
        new.
        """
        files = self._files(table)
        df = self._read(files.folders, self.schemas[table])
        if df is None or not files.replaced:
            return df
        # Spark drops these files when it lists the folders, before reading any.
        return df.filter(~F.col("_metadata.file_name").isin(*files.replaced))

    def _read(self, paths: tuple[str, ...], schema: StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(*paths)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def exists(self, table: str) -> bool:
        return self._open(table) is not None

    def read(self, table: str) -> DataFrame:
        """The table's current rows; an empty frame when it has never been written."""
        df = self._open(table)
        return df if df is not None else empty_frame(self.spark, self.schemas[table])

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows after checking their columns against the table's schema."""
        check_columns(df, self.schemas[table], table)
        self._turn()
        df.write.mode("append").parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> str:
        """Rewrite a table from rows that may have been computed from it.

        The rows are written once, to a folder of their own, which then becomes
        the table. If either write fails, the table stays as it was and the
        call can be repeated. Earlier versions are left in place for readers
        that still use them. Returns the new folder.
        """
        check_columns(df, self.schemas[table], table)
        self._rewrite(table, df, None)
        return self.path(table)

    def update(self, table: str, rows: DataFrame, key: str) -> None:
        """Put ``rows`` in place of the stored ones with the same ``key``.

        ``rows`` are whole rows, already materialised, with one row per key that
        the table holds. Only files that hold such a row are written anew, in a
        folder of their own that then counts instead of them. If either write
        fails, the table stays as it was. No rows, no write.
        """
        check_columns(rows, self.schemas[table], table)
        stored = self.read(table)
        keys = rows.select(F.col(key).alias("__key")).hint("merge")  # may be most of the table: never broadcast
        file = F.col("_metadata.file_name")
        hit = stored.select(key, file.alias("file")).join(keys, F.col(key) == F.col("__key"), "left_semi")
        names = sorted(r["file"] for r in hit.select("file").distinct().collect())  # at most one per stored file
        if names:
            others = stored.filter(file.isin(*names)).join(keys, F.col(key) == F.col("__key"), "left_anti")
            self._rewrite(table, others.unionByName(rows).coalesce(len(names)), names)

    def _rewrite(self, table: str, df: DataFrame, replaced: list[str] | None) -> None:
        self._turn()
        version = self._files(table).version + 1
        folder = f"{table}-v{version}-{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{folder}")
        self._record(table, version, folder, replaced)
        with self._log_lock:
            self._note(table, version, folder, replaced)

    def _record(self, table: str, version: int, folder: str, replaced: list[str] | None) -> None:
        row = self.spark.createDataFrame([(table, version, folder, replaced)], VERSIONS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/{VERSIONS}")
