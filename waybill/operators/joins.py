"""Joins that minimize shuffled rows and broadcast only data whose size is measured or bounded.

Inputs are read more than once, so they should be scans or checkpoints. ``how`` must be an inner or any left join.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.skew import build_hot_key_predicate
from waybill.session import get_cached_size, measure_size

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

# The Bloom filter is a table of 64-bit words, where each key sets a few bits in one word. At 4 keys per word the
# false positive rate is 0.5%; at 24 the filter is no longer worth using. _MOST_WORDS caps the broadcast size.
_BITS_PER_KEY = 4
_KEYS_PER_WORD, _MOST_KEYS_PER_WORD = 4, 24
_MOST_WORDS = 2**22


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows, measured uncompressed, are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_broadcast_threshold(rows.sparkSession)
    return threshold >= 0 and measure_size(rows).bytes <= threshold


def is_known_broadcastable(rows: DataFrame) -> bool:
    """Like ``fits_broadcast``, but return False instead of scanning the data when its size is not cached."""
    return get_cached_size(rows) is not None and fits_broadcast(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size fits the threshold, and a sort-merge join hint otherwise."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table that has one row per key.

    A small lookup is broadcast. Otherwise only its hot keys are, bounded by ``skew.MAX_SLICES``: rows with a hot key
    are joined without a shuffle, and the rest are shuffled. If ``rows`` is expensive to compute, pass a cheaper
    DataFrame with the same key values as ``keys_like`` to use for hot key detection.
    """
    keys = _validate_join_keys(rows, lookup_df, keys)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), keys, how)
    is_hot = build_hot_key_predicate(rows if keys_like is None else keys_like, keys)
    hot_joined_df = rows.filter(is_hot).join(
        F.broadcast(lookup_df.filter(is_hot)), keys, how
    )
    cold_df = rows.filter(~is_hot)
    if how == "left_semi":
        cold_df, _ = _split_by_bloom_filter(cold_df, lookup_df, keys)
    return hot_joined_df.unionByName(cold_df.join(lookup_df.hint("merge"), keys, how))


def join_batch(
    table: DataFrame, batch_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a large table without hot keys to a batch that matches only a subset of its rows.

    A small batch is broadcast. Otherwise a Bloom filter of its keys is, and only the rows that pass are shuffled.
    Building the filter shuffles the batch's keys, so it is skipped if the table is known to be no larger than the batch.
    """
    keys = _validate_join_keys(table, batch_df, keys)
    if fits_broadcast(batch_df):
        return table.join(F.broadcast(batch_df), keys, how)
    if (table_size := get_cached_size(table)) and table_size.bytes <= measure_size(
        batch_df
    ).bytes:
        return table.join(batch_df.hint("merge"), keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(table, batch_df, keys)
    joined_df = candidates_df.join(batch_df.hint("merge"), keys, how)
    return (
        joined_df
        if how in ("inner", "left_semi")
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def _validate_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[str]:
    """Require matching key types: both sides are split by key hash, and equal values of different types hash differently."""
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"The join key {key} has a different type on each side")
    return list(keys)


def _split_by_bloom_filter(
    rows: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches and definite non-matches for the keys in ``build_df``."""
    key_count = measure_size(build_df).rows
    if key_count > _MOST_WORDS * _MOST_KEYS_PER_WORD:
        return rows, rows.filter(F.lit(False))
    key_hash = F.xxhash64(*keys)

    def build_bit_mask(hash_index: int) -> Column:
        bit_position = F.shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % min(
        key_count // _KEYS_PER_WORD + 1, _MOST_WORDS
    )
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask), map(build_bit_mask, range(_BITS_PER_KEY))
    )
    bloom_df = F.broadcast(
        build_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(key_mask).alias("_bits")
        )
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(key_mask) == key_mask
    )
    return rows.join(bloom_df, might_contain, "left_semi"), rows.join(
        bloom_df, might_contain, "left_anti"
    )
