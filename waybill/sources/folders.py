"""Read input tables from a directory in which table NAME is the Parquet file or directory ``NAME.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Protocol, runtime_checkable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.tables import Table


@runtime_checkable
class TableProvider(Protocol):
    """A table source that can be used in place of an input directory, such as a warehouse snapshot."""

    def read(self, table: Table) -> DataFrame: ...


def table_path(folder: str, table: Table) -> str:
    return f"{str(folder).rstrip('/')}/{table.name}.parquet"


def read_table(
    spark: SparkSession, folder: str | TableProvider, table: Table
) -> DataFrame:
    """Read a table with its declared schema, without schema inference."""
    if isinstance(folder, TableProvider):
        return folder.read(table)
    return spark.read.schema(table.schema).parquet(table_path(folder, table))


def stream_table(
    spark: SparkSession, folder: str, table: Table, **options: str | int
) -> DataFrame:
    """Read a table as a stream. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""
    # The file source rejects a plain path to a single file but accepts a glob pattern that matches one.
    pattern = f"{str(folder).rstrip('/')}/{{{table.name}.parquet}}"
    return spark.readStream.schema(table.schema).options(**options).parquet(pattern)


def literal_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from status or config rows. Keys that are not in the schema are ignored."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row.get(name) for row in rows] for name in struct_type.fieldNames()
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
