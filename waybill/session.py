"""Spark session settings, checkpointing to a shared working directory, and DataFrame size estimates."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Mapping
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"

# These settings affect speed and disk use only; results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}

_BYTES_PER_VALUE = 16


class SizeEstimate(NamedTuple):
    """An upper bound on a DataFrame's row count, and the uncompressed size of those rows in bytes."""

    rows: int
    bytes: int


_SIZE_CACHE: WeakKeyDictionary[DataFrame, SizeEstimate] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("waybill").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in one process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waybill-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_dir(spark)}/waybill-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    return materialize_with_metrics(rows)[0]


def materialize_by_key(aggregated_df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve an aggregate's partitioning so a join on its keys does not reshuffle it.

    Checkpointing an adaptive plan loses its output partitioning, so AQE is disabled in the session of
    ``aggregated_df`` during the write. Streaming micro-batches run in their own session.
    """
    conf = aggregated_df.sparkSession.conf
    original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
    conf.set(_AQE_ENABLED_KEY, "false")
    try:
        return materialize(aggregated_df)
    finally:
        conf.set(_AQE_ENABLED_KEY, original_aqe_setting)


def materialize_with_metrics(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``materialize``, but also return numeric or string aggregates, observed with the size during the write."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_dir(rows.sparkSession))
    metrics = [
        metric.alias(f"metric_{i}")
        for i, metric in enumerate([*_size_metrics(rows), *aggregates])
    ]
    observed_df = rows.observe("checkpoint", *metrics)
    checkpointed_df = observed_df.checkpoint()
    # An Observation object would make the session unserializable in Spark 4.1, and with it every fitted ML model.
    metrics_row = (
        observed_df._jdf.queryExecution().observedMetrics().apply("checkpoint")
    )
    row_count, size_bytes, *aggregate_values = json.loads(metrics_row.json()).values()
    _SIZE_CACHE[checkpointed_df] = SizeEstimate(row_count, size_bytes)
    return checkpointed_df, aggregate_values


def get_cached_size(rows: DataFrame) -> SizeEstimate | None:
    """Return the size cached by a checkpoint, ``inherit_size_bound`` or ``measure_size``, if any."""
    return _SIZE_CACHE.get(rows)


def measure_size(rows: DataFrame) -> SizeEstimate:
    """Return the size of ``rows``, scanning the data only on a cache miss."""
    if rows not in _SIZE_CACHE:
        _SIZE_CACHE[rows] = SizeEstimate(*rows.agg(*_size_metrics(rows)).first())
    return _SIZE_CACHE[rows]


def inherit_size_bound(
    parent_df: DataFrame, subset_df: DataFrame, rows: int | None = None
) -> DataFrame:
    """Return ``subset_df``, a filter or projection of ``parent_df``, caching the parent's size as its upper bound.

    If given, ``rows`` overrides the inherited row count.
    """
    if size := get_cached_size(parent_df):
        _SIZE_CACHE[subset_df] = (
            size if rows is None else SizeEstimate(rows, size.bytes)
        )
    return subset_df


def _size_metrics(rows: DataFrame) -> list[Column]:
    return [
        F.count("*"),
        F.expr(f"zeroifnull(sum({_fields_size_sql('', rows.schema)}))"),
    ]


def _fields_size_sql(prefix: str, schema: StructType) -> str:
    size_exprs = [
        _value_size_sql(f"{prefix}`{field.name.replace('`', '``')}`", field.dataType)
        for field in schema
    ]
    return " + ".join(size_exprs) or "0L"


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        return _fields_size_sql(f"{expr}.", data_type)
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return _value_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    if isinstance(data_type, ArrayType):
        return f"zeroifnull(aggregate({expr}, 0L, (total, each) -> total + {_value_size_sql('each', data_type.elementType)}))"
    is_variable_length = isinstance(data_type, StringType | BinaryType)
    return (
        f"{_BYTES_PER_VALUE}L + zeroifnull(octet_length({expr}))"
        if is_variable_length
        else f"{_BYTES_PER_VALUE}L"
    )
