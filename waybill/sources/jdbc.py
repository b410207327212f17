"""Write tables to a relational database and read them back over parallel JDBC connections."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import urlparse

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from waybill.session import is_local, new_run_dir

log = logging.getLogger(__name__)

URL_SETTING = "spark.waybill.jdbc.url"

# Columns that exceed the VARCHAR limit of common databases use the database's unbounded text type instead.
_SHORTEST_VARCHAR, _LONGEST_VARCHAR = 255, 4000

_BATCH_SIZE = 10_000
_MAX_COPY_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC URL, its connection ``properties`` such as user and password, and the maximum number of connections."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured in ``spark.waybill.jdbc.url``.

        A local session without the setting gets a new embedded Derby database. It is visible only to that process,
        so it can verify a round trip but says nothing about behaviour on a cluster.
        """
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(f"Pass a database or set {URL_SETTING}")
        db_path = urlparse(new_run_dir(spark)).path
        spark._jvm.System.setProperty("derby.stream.error.file", f"{db_path}.log")
        return cls(f"jdbc:derby:{db_path};create=true")

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {
            "url": self.url,
            "preferTimestampNTZ": "true",
            "fetchsize": _BATCH_SIZE,
            **self.properties,
        }
        return spark.read.format("jdbc").options(**options)

    def _ask(self, spark: SparkSession, query: str) -> tuple:
        return tuple(self._reader(spark).option("query", query).load().collect()[0])

    def replace_table(self, table_name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, sizing string columns to fit their longest value.

        Each task commits independently, so a task lost just after committing inserts duplicates when it is
        retried. The row count is therefore verified afterwards, and the write is retried on a mismatch.
        """
        string_columns = [column for column, dtype in df.dtypes if dtype == "string"]
        expected_count, *widths = df.agg(
            F.count("*"), *(F.max(F.octet_length(column)) for column in string_columns)
        ).first()
        column_types = [
            f"`{column}` VARCHAR({max(width or 0, _SHORTEST_VARCHAR)})"
            for column, width in zip(string_columns, widths, strict=True)
            if (width or 0) <= _LONGEST_VARCHAR
        ]
        options = {"batchsize": _BATCH_SIZE, "numPartitions": self.connections}
        if column_types:
            options["createTableColumnTypes"] = ", ".join(column_types)
        for _ in range(_MAX_COPY_ATTEMPTS):
            df.write.options(**options).jdbc(
                self.url, table_name, mode="overwrite", properties=dict(self.properties)
            )
            (actual_count,) = self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS row_count FROM {table_name}"
            )
            if actual_count == expected_count:
                return
            log.warning(
                "Table %s holds %s rows instead of %s",
                table_name,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"Could not copy exactly {expected_count} rows into {table_name}"
        )

    def read_table(
        self, spark: SparkSession, table_name: str, split_by: str
    ) -> DataFrame:
        """Read the table range-partitioned on the integer column ``split_by``, with one partition per connection."""
        lower_bound, upper_bound = self._ask(
            spark,
            f'SELECT MIN("{split_by}") AS low, MAX("{split_by}") AS high FROM {table_name}',
        )
        partition_options = {
            "lowerBound": lower_bound or 0,
            "upperBound": upper_bound or 0,
            "numPartitions": self.connections,
        }
        return (
            self._reader(spark)
            .options(dbtable=table_name, partitionColumn=split_by, **partition_options)
            .load()
        )
