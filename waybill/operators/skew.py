"""Detect hot keys that are too large for one task and range-partition them into ordered slices.

A slice is about a quarter of a shuffle partition, and a key is hot if it fills at least one slice. Slice boundaries
come from a small sample, as in a distributed sort. They are embedded as literals, so a retried task routes every row
the same way. Boundaries only affect which task processes a row, never the result.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.search import search_sorted
from waybill.session import materialize_with_metrics, get_cached_size

SLICE_COLUMN = "_slice"

# Caps the number of slice boundaries, and therefore the number of hot keys and the data broadcast for them.
MAX_SLICES = 100_000

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 32
_CANDIDATES_PER_TASK = 2048
_KEY_HASH_COLUMN = "_key_hash"
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate matching the hot keys of ``df``. It can be applied to any DataFrame with the same key columns."""
    return _is_hot_key(keys, _find_slice_boundaries(df, keys, order=[]))


def with_slices(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add ``SLICE_COLUMN``: an index that increases with ``order`` within a hot key, and is null for other keys.

    Rows that tie on all ``order`` columns share a slice, so the last column should be unique. Without ``keys`` the
    whole table is one hot key. ``df`` is read once to find the boundaries, so it should be a scan or a checkpoint.
    """
    boundaries = _find_slice_boundaries(df, keys, order)
    position = _sort_position(keys, order)
    slice_index = search_sorted(
        position, boundaries, kind=df.select(position).dtypes[0][1]
    )
    return df.withColumn(
        SLICE_COLUMN,
        F.when(_is_hot_key(keys, boundaries), slice_index) if keys else slice_index,
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys) if keys else F.lit(0)


def _sort_position(keys: Sequence[str], order: Sequence[str]) -> Column:
    return F.struct(_key_hash(keys).alias(_KEY_HASH_COLUMN), *order)


def _find_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> list[dict]:
    """Return the sort positions at which a hot key starts a new slice."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = (
        min(num_partitions * _SLICES_PER_PARTITION, MAX_SLICES) * _SAMPLES_PER_SLICE
    )
    sample_df = _sample_rows(df, [*keys, *order], sample_size)
    key_window = Window.partitionBy(F.col("position")[_KEY_HASH_COLUMN]).orderBy(
        "position"
    )
    boundaries_df = (
        sample_df.select(_sort_position(keys, order).alias("position"))
        .withColumn("probe_no", F.row_number().over(key_window))
        .filter(F.col("probe_no") % _SAMPLES_PER_SLICE == 0)
        .select(F.to_json("position", _MICROSECOND_TIMESTAMP_OPTIONS))
    )
    return [
        json.loads(boundary) for (boundary,) in boundaries_df.collect()[:MAX_SLICES]
    ]


def _sample_rows(df: DataFrame, columns: Sequence[str], sample_size: int) -> DataFrame:
    """Uniformly sample about ``sample_size`` rows in one pass, even if the row count is unknown.

    Without a row count, each task samples at a decreasing rate and weights each row by the number of rows it represents.
    """
    if size := get_cached_size(df):
        return df.select(*columns).sample(
            sample_size / max(size.rows, sample_size), seed=0
        )
    index_in_partition = F.monotonically_increasing_id() % 2**33
    weight = F.col("_stands_for")
    weighted_df = df.select(
        *columns,
        F.greatest(index_in_partition / _CANDIDATES_PER_TASK, F.lit(1)).alias(
            "_stands_for"
        ),
    )
    candidates_df, (total_weight,) = materialize_with_metrics(
        weighted_df.filter(F.rand(0) * weight < 1), F.sum(weight)
    )
    return candidates_df.filter(
        F.rand(2**40) * (total_weight or 0) < weight * sample_size
    )


def _is_hot_key(keys: Sequence[str], boundaries: list[dict]) -> Column:
    return (
        _key_hash(keys).isin(
            sorted({boundary[_KEY_HASH_COLUMN] for boundary in boundaries})
        )
        if boundaries
        else F.lit(False)
    )
