"""Parquet tables with atomic multi-table commits.

Data directories are immutable: jobs only write new ones. A small commit file lists the directories in each table,
and readers use the latest commit. As a result, a failed job exposes no partial writes, a table is always consistent
with its cursor, and previously read DataFrames remain valid. A warehouse supports one writer at a time.

Updates and deletes are spread across a large table, so they use merge-on-read: they are appended to a small
corrections table and applied at read time until ``Warehouse.compact`` merges them into the base table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import is_known_broadcastable
from waybill.operators.merge import last_per_key, anti_join
from waybill.session import new_run_dir
from waybill.sources.files import FileSystemClient
from waybill.sources.folders import literal_rows, table_path
from waybill.tables import Table

_MONTH_PARTITION_COLUMN = "stored_month"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits first. The failed transaction has no visible effects and can be retried."""


class DataDirectory(NamedTuple):
    """A directory of a table's data files. If ``month`` is None, it may contain rows of any date."""

    path: str
    month: int | None = None


def _partition_month(table: Table) -> Column:
    """Return a row's month partition as yyyyMM, or 0 if its date is null."""
    date_col = F.expr(table.dated_by)
    return F.zeroifnull(F.year(date_col) * 100 + F.month(date_col))


def _max_id_key(table: Table) -> str:
    return f"{table.name}.highest_id"


class Snapshot:
    """A view of the warehouse at one commit. ``marks`` holds key-value metadata committed with the tables."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.spark = warehouse.spark
        self._root = warehouse.root
        self._files = warehouse.files
        self._commit_path = warehouse.commit_path
        latest_version = warehouse.newest_version()
        commit = (
            json.loads(self._files.read_text(self._commit_path(latest_version)))
            if latest_version
            else {}
        )
        self.version: int = commit.get("version", 0)
        self.marks: dict[str, int | str] = commit.get("marks", {})
        self._tables = {
            name: [DataDirectory(*entry) for entry in entries]
            for name, entries in commit.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(
        self, table: Table, months_of: DataFrame | None = None
    ) -> list[DataDirectory]:
        """Return the table's data directories, pruning partitions whose month is not in ``months_of`` if given."""
        directories = self._tables.get(table.name, [])
        if months_of is None or all(
            directory.month is None for directory in directories
        ):
            return directories
        months = {
            row[0]
            for row in months_of.select(_partition_month(table)).distinct().collect()
        }
        return [
            directory
            for directory in directories
            if directory.month is None or directory.month in months
        ]

    def read(self, table: Table, months_of: DataFrame | None = None) -> DataFrame:
        """Read the table with corrections applied, or return an empty DataFrame if it was never written.

        ``months_of`` prunes partitions as in ``folders``, but corrected rows are returned regardless of month.
        """
        base_rows = self._read(table, self.folders(table, months_of))
        correction_dirs = self.folders(table.corrections)
        keys = table.columns[:1]
        if not correction_dirs:
            return base_rows
        corrections = self._read(table.corrections, correction_dirs)
        latest = (
            last_per_key(corrections, keys, "correction_no")
            if len(correction_dirs) > 1
            else corrections
        )
        return anti_join(base_rows, corrections, keys).unionByName(
            latest.filter("NOT is_removed").select(table.columns)
        )

    def is_scattered(self, table: Table) -> bool:
        """Return whether the table needs compaction: it has corrections or directories that could be merged."""
        months = [directory.month for directory in self.folders(table)]
        has_mixed_layout = None in months and len(months) > 1
        return (
            bool(self.folders(table.corrections))
            or has_mixed_layout
            or len(set(months)) < len(months)
        )

    def highest_id(self, table: Table) -> int:
        """Return the maximum id stored in or reserved for the table's first column, or 0 if there is none."""
        if _max_id_key(table) in self.marks:
            return self.marks[_max_id_key(table)]
        return self.read(table).agg(F.max(table.columns[0])).first()[0] or 0

    def _read(self, table: Table, directories: Sequence[DataDirectory]) -> DataFrame:
        if not directories:
            return literal_rows(self.spark, [], table.schema)
        reader = self.spark.read.schema(table.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(*(directory.path for directory in directories))


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes, which are invisible to other readers until commit."""

    def adopt(self, table: Table, source: str | Snapshot) -> None:
        """Initialize a table from an input directory or another warehouse without copying its files."""
        if isinstance(source, Snapshot):
            self._tables.update(
                {t.name: source.folders(t) for t in (table, table.corrections)}
            )
        else:
            self._tables[table.name] = [
                DataDirectory(self._files.absolute(table_path(source, table)))
            ]

    def point_to(self, table: Table, directories: Sequence[DataDirectory]) -> None:
        """Point the table at existing data directories without copying their files."""
        self._tables[table.name] = list(directories)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._tables[table.name] = []
        self._tables.pop(table.corrections.name, None)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table. As in all writes, columns are matched by name and extra columns are ignored."""
        self._tables[table.name] = self.folders(table) + self._write(
            table, df, gather_months=True
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        new_dirs = self._write(table, df)
        self.clear(table)
        self._tables[table.name] = new_dirs

    def correct(self, table: Table, df: DataFrame) -> None:
        """Update the rows that match ``df`` on the table's first column, which must be a unique key."""
        self._add_corrections(table, df, {"is_removed": F.lit(False)})

    def remove(self, table: Table, df: DataFrame) -> None:
        """Delete the rows that match ``df`` on the table's first column, which must be a unique key."""
        null_columns = dict.fromkeys(table.columns[1:], F.lit(None))
        self._add_corrections(table, df, {**null_columns, "is_removed": F.lit(True)})

    def rewrite(
        self,
        table: Table,
        months_of: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the month partitions in ``months_of`` by applying ``transform``; other partitions are unchanged.

        ``transform`` may also receive rows from other months and must preserve them. It may add rows for any month.
        Use this instead of ``correct`` and ``remove`` when changes are concentrated in a few partitions.
        """
        affected_dirs = self.folders(table, months_of)
        unchanged_dirs = [
            directory
            for directory in self.folders(table)
            if directory not in affected_dirs
        ]
        self._tables[table.name] = unchanged_dirs + self._write(
            table, transform(self._read(table, affected_dirs))
        )

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        keys: Sequence[str],
        replacing: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching the keys and months of ``replacing`` (default: ``df``), then insert ``df``."""
        to_delete = df if replacing is None else replacing
        self.rewrite(
            table,
            to_delete,
            lambda existing: anti_join(existing, to_delete, keys).unionByName(
                df.select(table.columns)
            ),
        )

    def reserve_ids(self, table: Table, count: int) -> int:
        """Reserve the table's next ``count`` ids and return the previous maximum id."""
        max_id = self.highest_id(table)
        self.marks[_max_id_key(table)] = max_id + count
        return max_id

    def new_path(self, name: str) -> str:
        """Return a unique path for data written by this transaction."""
        return f"{self._root}/{name}/v{self.version + 1}-{uuid.uuid4().hex[:12]}"

    def _add_corrections(
        self, table: Table, df: DataFrame, column_values: dict[str, Column]
    ) -> None:
        repartitioned = (
            df.coalesce(1) if is_known_broadcastable(df) else df.hint("rebalance")
        )
        correction_no = F.lit(len(self.folders(table.corrections)))
        self.append(
            table.corrections,
            repartitioned.withColumns(
                {**column_values, "correction_no": correction_no}
            ),
        )

    def _write(
        self, table: Table, df: DataFrame, gather_months: bool = False
    ) -> list[DataDirectory]:
        path = self.new_path(table.name)
        df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in table.types.items()
            )
        )
        if table.dated_by is None:
            df.write.parquet(path)
            return [DataDirectory(path)]
        df = df.withColumn(_MONTH_PARTITION_COLUMN, _partition_month(table))
        (
            df.hint("rebalance", _MONTH_PARTITION_COLUMN) if gather_months else df
        ).write.partitionBy(_MONTH_PARTITION_COLUMN).parquet(path)
        return [
            DataDirectory(f"{path}/{name}", int(name.split("=")[1]))
            for name in self._files.names(f"{path}/{_MONTH_PARTITION_COLUMN}=*")
        ]

    def _commit_text(self) -> str:
        return json.dumps(
            {"version": self.version + 1, "marks": self.marks, "tables": self._tables}
        )

    def __enter__(self) -> Transaction:
        self._unchanged = self._commit_text()
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        """Commit the transaction unless the block raised an exception or made no changes."""
        if exc_type is not None or self._commit_text() == self._unchanged:
            return
        try:
            self._files.publish_text(
                self._commit_path(self.version + 1), self._commit_text()
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self._root} changed after version {self.version}"
            ) from error


class Warehouse:
    """Tables stored under ``root``, which must be accessible to all executors and defaults to a new run directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        root = str(root).rstrip("/") if root else new_run_dir(spark)
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.absolute(root)
        self.commits = f"{self.root}/commits"
        self._version_seen = 0

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        source: str | Snapshot,
        tables: Sequence[Table],
        root: str | None = None,
    ) -> Warehouse:
        """Open a warehouse and initialize any missing ``tables`` from an input directory or snapshot."""
        warehouse = cls(spark, root)
        with warehouse.transaction() as tx:
            for table in tables:
                if not tx.has(table):
                    tx.adopt(table, source)
        return warehouse

    def commit_path(self, version: int) -> str:
        return f"{self.commits}/{version:012d}.json"

    def newest_version(self) -> int:
        """Return the latest commit version, or 0. Commits are listed once; later calls probe from the cached version."""
        if not self.files.exists(self.commit_path(self._version_seen)):
            self._version_seen = int(
                (self.files.last_name(f"{self.commits}/*.json") or "0").removesuffix(
                    ".json"
                )
            )
        while self.files.exists(
            self.commit_path(next_version := self._version_seen + 1)
        ):
            self._version_seen = next_version
        return next_version - 1

    def snapshot(self) -> Snapshot:
        return Snapshot(self)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def transaction(self) -> Transaction:
        """Return a context manager that commits atomically on exit and discards its changes on an exception."""
        return Transaction(self)

    def compact(self, table: Table) -> None:
        """Merge corrections and small appended directories into new files using the schema of ``table``.

        Files are range-partitioned on the first column so that incremental scans can still skip most of them.
        """
        range_columns = (
            [_partition_month(table), table.columns[0]]
            if table.dated_by
            else [table.columns[0]]
        )
        with self.transaction() as tx:
            tx.replace(
                table,
                tx.read(table).repartitionByRange(
                    *range_columns, F.xxhash64(*table.columns)
                ),
            )

    def unused_folders(self, table: Table) -> list[str]:
        """List the table's directories not referenced by the latest commit: old versions and output of failed jobs.

        This does not delete them. They are safe to delete once no job is running and no reader needs an older commit.
        """
        # Compare relative paths, since the root may have been specified differently when a directory was written.
        referenced = {
            directory.path.rpartition(f"/{table.name}/")[2]
            for directory in self.snapshot().folders(table)
        }
        table_dir = f"{self.root}/{table.name}"
        names = self.files.names(f"{table_dir}/v*")
        if table.dated_by:
            names = [
                f"{name}/{partition}"
                for name in names
                for partition in self.files.names(
                    f"{table_dir}/{name}/{_MONTH_PARTITION_COLUMN}=*"
                )
            ]
        return [f"{table_dir}/{name}" for name in names if name not in referenced]
