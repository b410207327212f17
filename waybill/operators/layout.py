"""Helpers that control where and how often expensive expressions are evaluated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated once per row, regardless of how many filters reference them.

    Predicate pushdown inlines a projected expression into every filter on it. The optimizer does not inline generator
    output, so the columns are produced by a single-row generator.
    """
    columns_struct = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    return df.select("*", F.inline(F.array(columns_struct)))


def repartition_small_scan(scan_df: DataFrame, unique_column: str) -> DataFrame:
    """Repartition a scan that would use at most half of the cores, ahead of expensive per-row work.

    Larger scans and streaming DataFrames are returned unchanged.
    """
    if scan_df.isStreaming:
        return scan_df
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    active_partitions = scan_df.rdd.getNumPartitions()
    if num_cores / 2 < active_partitions <= num_cores * 2:
        # A Parquet row group cannot be split, so many of these partitions may be empty.
        active_partitions = scan_df.select(F.spark_partition_id()).distinct().count()
    return (
        scan_df
        if active_partitions > num_cores / 2
        else scan_df.repartition(num_cores, unique_column)
    )
