"""Stream new rows from a table in an input directory or a warehouse.

Warehouse directories cannot be used directly as a file source: some contain uncommitted data, and compaction rewrites
old rows into new directories. Instead, the stream reads an *inbox*, an append-only list of directories in its own
warehouse. Directories appended to the source are registered in the inbox and read in place. Only after a compaction
or correction are new rows identified by id and copied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.files import FileSystemClient
from waybill.sources.folders import stream_table
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.tables import Table

# Id columns that increase monotonically in arrival order.
_INCREMENTAL_ID_COLUMNS = ("id", "page_id")


def stream_new_rows(
    warehouse: Warehouse, source: str | Snapshot, table: Table
) -> DataFrame:
    """Return a streaming DataFrame of ``table`` for a query that tracks its progress in ``warehouse``.

    When restarted on a later snapshot, the stream emits each newly added row exactly once, with its values as of that
    snapshot. Corrections to rows already consumed are not emitted. Tables without ids must be append-only.
    """
    if not isinstance(source, Snapshot):
        return stream_table(warehouse.spark, source, table)
    inbox = Table(f"{table.name}_inbox", table.types)
    with warehouse.transaction() as tx:
        _copy_new_rows_to_inbox(tx, inbox, source, table)
    paths = [directory.path for directory in tx.folders(inbox)] or [
        tx.new_path(inbox.name)
    ]
    reader = warehouse.spark.readStream.schema(table.schema).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(FileSystemClient(warehouse.spark, paths[0]).pattern_of(paths))


def _copy_new_rows_to_inbox(
    tx: Transaction, inbox: Table, source: Snapshot, table: Table
) -> None:
    last_seen = Table(f"{table.name}_seen", table.types)
    last_id_key = f"{inbox.name}.last_id"
    id_column = table.columns[0]
    previous_dirs = tx.folders(last_seen)
    current_dirs = source.folders(table)
    new_rows = (
        source.read(table).filter(F.col(id_column) > tx.marks[last_id_key])
        if last_id_key in tx.marks
        else source.read(table)
    )
    last_id = (
        new_rows.agg(F.max(id_column)).first()[0]
        if id_column in _INCREMENTAL_ID_COLUMNS
        else None
    )
    if current_dirs[: len(previous_dirs)] == previous_dirs and not source.folders(
        table.corrections
    ):
        tx.point_to(inbox, tx.folders(inbox) + current_dirs[len(previous_dirs) :])
    elif id_column not in _INCREMENTAL_ID_COLUMNS:
        raise ValueError(
            f"{table.name} was rewritten and has no ids that tell its new rows; start with a new root"
        )
    elif last_id is not None:
        tx.append(inbox, new_rows)
    tx.point_to(last_seen, current_dirs)
    if last_id is not None:
        tx.marks[last_id_key] = last_id
