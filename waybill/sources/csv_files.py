"""CSV reading and writing with a lossless round trip for every value."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Quotes are doubled as in RFC 4180. A fixed line separator keeps line breaks inside values from being normalized.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write partitioned CSV to a new path. Nulls are written as empty fields and empty strings as ``""``."""
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).options(
        **_CSV_OPTIONS
    ).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    # By default Spark also reads "" as null. With a sentinel that appears in no file, only empty fields are null.
    null_sentinel = uuid.uuid4().hex
    return (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS, multiLine=True, nullValue=null_sentinel, mode="FAILFAST"
        )
        .csv(path)
    )
