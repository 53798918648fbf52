"""A folder of Parquet tables with atomic multi-table commits.

A batch writes each table to a separate folder, then creates a single numbered commit marker that lists
those folders::

    <root>/<table>/batch_no=<n>/attempt=<id>/*.parquet
    <root>/_batches/<n>.json

Readers only open folders listed in the markers, so partial batches are never visible and the markers form
a durable commit log. Periodically a marker also includes a snapshot of all earlier commits, so opening a
store only reads a few markers. Nothing is overwritten. A store supports one writer at a time.
"""

import uuid
from bisect import bisect
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorebook.operators.frames import create_small_df
from scorebook.session import map_concurrently
from scorebook.sources import files

BATCH_NO = "batch_no"
SNAPSHOT_INTERVAL = 64

# Table folders written and committed by this process, keyed by store root. No other folders are ever deleted.
_created_by_process: dict[str, set[str]] = {}


class Store:
    """A view of the tables under ``root`` as of when it was opened, plus the batches committed through it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_batches = max(self._last_snapshot() - 1, 0)
        self._names: set[str | None] = set()
        self._facts: dict[str, Any] = {}
        self._parts: dict[str, list[dict[str, Any]]] = {}
        self.refresh()

    def refresh(self) -> None:
        """Load any batches committed by other writers since the last refresh."""
        while files.exists(self.spark, path := self._marker_path(self.n_batches + 1)):
            self._take_in(files.read_json(self.spark, path))

    def has_batch(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return name in self._names

    def has_table(self, table: str) -> bool:
        """Return whether any committed batch wrote the table."""
        return table in self._parts

    def fact(self, name: str, default: Any = None) -> Any:
        """Return the latest metadata value committed under ``name``."""
        return self._facts.get(name, default)

    def folders(self, table: str) -> list[str]:
        """Return the table's data folders, one per batch, starting from the last batch that replaced it."""
        return [f"{self.root}/{part['folder']}" for part in self._parts.get(table, ())]

    def read(
        self, table: str, empty_schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table. If it does not exist, return an empty DataFrame with ``empty_schema`` if given, else raise."""
        if empty_schema is not None and not self.has_table(table):
            return create_small_df(self.spark, [], empty_schema)
        return self.read_with_batch_no(table).drop(BATCH_NO)

    def read_with_batch_no(self, table: str) -> DataFrame:
        """Read a table, including the number of the batch that wrote each row."""
        if not self.has_table(table):
            raise LookupError(f"{self.root} has no table {table}")
        reader = self.spark.read.schema(
            StructType.fromJson(self._parts[table][-1]["schema"])
        )
        return (
            reader.option("basePath", f"{self.root}/{table}")
            .parquet(*self.folders(table))
            .drop("attempt")
        )

    def begin(self, name: str | None = None) -> "Batch":
        """Start the next batch. Naming it lets a restarted job check whether it was already committed."""
        return Batch(self, name)

    def record(self, number: int, marker: dict[str, Any]) -> None:
        """Write a batch's commit marker. Fails if another writer has already committed this batch number."""
        if number % SNAPSHOT_INTERVAL == 0:
            marker = {
                **marker,
                "before": {
                    "names": list(self._names),
                    "facts": self._facts,
                    "parts": self._parts,
                },
            }
        files.create_json(self.spark, self._marker_path(number), marker)
        self._take_in(marker)

    def free(self, superseded: Iterable[str]) -> list[str]:
        """Delete the superseded folders that this process wrote, and return the remaining superseded folders.

        A reader that opened the store before they were superseded will fail to read them and must reopen the store.
        """
        unreferenced = set(superseded) - {
            folder for table in self._parts for folder in self.folders(table)
        }
        owned = _created_by_process.get(self.root, set())
        for folder in owned & unreferenced:
            files.remove_own_folder(self.spark, folder)
        return sorted(unreferenced - owned)

    def _marker_path(self, number: int) -> str:
        return f"{self.root}/_batches/{number:08d}.json"

    def _last_snapshot(self) -> int:
        """Find the batch number of the latest snapshot marker by exponential search, or return 0 if there is none."""

        def is_missing(snapshot_no: int) -> bool:
            return not files.exists(
                self.spark, self._marker_path(snapshot_no * SNAPSHOT_INTERVAL)
            )

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return SNAPSHOT_INTERVAL * bisect(range(1, upper_bound), False, key=is_missing)

    def _take_in(self, marker: dict[str, Any]) -> None:
        if snapshot := marker.get("before"):
            self._names, self._facts, self._parts = (
                set(snapshot["names"]),
                snapshot["facts"],
                snapshot["parts"],
            )
        self.n_batches += 1
        self._names.add(marker["name"])
        self._facts.update(marker["facts"])
        for table, part in marker["tables"].items():
            if part["replaces"]:
                self._parts.pop(table, None)
            self._parts.setdefault(table, []).append(part)


class Batch:
    """Table writes that become visible atomically on :meth:`commit`. Each table is written at most once."""

    def __init__(self, store: Store, name: str | None):
        self._store = store
        self._name = name
        self._number = store.n_batches + 1
        self.attempt = f"a{uuid.uuid4().hex[:12]}"
        self._tables: dict[str, dict[str, Any]] = {}
        self._paths: list[str] = []
        self.written: dict[str, DataFrame] = {}

    def reserve(self, table: str, schema: StructType, replace: bool = False) -> str:
        """Register a table in this batch and return its output path. The caller must write the Parquet files."""
        folder = f"{table}/{BATCH_NO}={self._number}/attempt={self.attempt}"
        self._paths.append(path := f"{self._store.root}/{folder}")
        self._tables[table] = {
            "folder": folder,
            "replaces": replace,
            "schema": schema.jsonValue(),
        }
        return path

    def write(
        self,
        table: str,
        df: DataFrame,
        replace: bool = False,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append ``df`` to a table, or supersede all its rows if ``replace`` is set. Return the written rows."""
        path = self.reserve(table, df.schema, replace)
        df.write.parquet(path, partitionBy=partition_by)
        self.written[table] = self._store.spark.read.schema(df.schema).parquet(path)
        return self.written[table]

    def write_all(
        self,
        tables: Mapping[str, DataFrame],
        replace: bool = False,
        partition_by: str | None = None,
    ) -> "Batch":
        """Write several tables concurrently. The resulting DataFrames are available in ``written``."""
        map_concurrently(
            self._store.spark,
            lambda name: self.write(name, tables[name], replace, partition_by),
            tables,
        )
        return self

    def commit(self, **facts: Any) -> None:
        """Commit all writes, along with ``facts``: small JSON metadata values that later batches need."""
        self._store.record(
            self._number, {"name": self._name, "tables": self._tables, "facts": facts}
        )
        _created_by_process.setdefault(self._store.root, set()).update(self._paths)
