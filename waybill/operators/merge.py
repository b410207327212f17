"""Warehouse merge semantics as DataFrame transformations: deduplication, key lookups, upserts and overwrites."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import is_known_broadcastable, join_batch
from waybill.session import materialize, inherit_size_bound


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, str], Column],
    order_by: str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    value_struct = F.struct(*(column for column in df.columns if column not in keys))
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(value_struct, order_by).alias("_winner"), *extra_aggs
    )
    return deduplicated_df.select("*", "_winner.*").drop("_winner")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus any ``extra_aggs`` over all of the key's rows.

    Map-side partial aggregation means a hot key sends only one row per task through the shuffle.
    """
    return _deduplicate_by_key(df, keys, F.min_by, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Like ``first_per_key``, but return the row with the highest ``order_by``."""
    return _deduplicate_by_key(df, keys, F.max_by, order_by, extra_aggs)


def _select_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the key columns. If ``df`` is known to be broadcastable, reuse its size bound to avoid measuring again."""
    return (
        inherit_size_bound(df, df.select(*keys))
        if is_known_broadcastable(df)
        else df.select(*keys)
    )


def semi_join(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in ``keys_df``."""
    return join_batch(target_df, _select_keys(keys_df, keys), keys, "left_semi")


def lookup_by_keys(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``semi_join``, but deduplicate ``keys_df`` first, so it may repeat a key any number of times."""
    return semi_join(target_df, materialize(keys_df.select(*keys).distinct()), keys)


def anti_join(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is not in ``keys_df``."""
    return join_batch(target_df, _select_keys(keys_df, keys), keys, "left_anti")


def upsert_columns(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    """Upsert on unique, non-null keys, changing only the ``update_columns`` of existing rows.

    A null in the source overwrites the target value. Target rows with no matching source row are unchanged.
    """
    value_columns = [column for column in target_df.columns if column not in keys]
    target_row = F.col("_stored")
    source_row = F.col("_incoming")

    def merge_column(column: str) -> Column:
        preferred, fallback = (
            (source_row, target_row)
            if column in update_columns
            else (target_row, source_row)
        )
        return (
            F.when(preferred.isNotNull(), preferred[column])
            .otherwise(fallback[column])
            .alias(column)
        )

    return (
        target_df.select(*keys, F.struct(*value_columns).alias("_stored"))
        .join(
            source_df.select(*keys, F.struct(*value_columns).alias("_incoming")),
            list(keys),
            "full",
        )
        .select(
            *(
                column if column in keys else merge_column(column)
                for column in target_df.columns
            )
        )
    )


def replace_where(
    target_df: DataFrame, source_df: DataFrame, condition: Column
) -> DataFrame:
    """Replace the target rows that match ``condition`` with the source rows that match it."""
    return target_df.filter(~F.coalesce(condition, F.lit(False))).unionByName(
        source_df.filter(condition)
    )
