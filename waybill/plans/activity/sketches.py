"""Approximate metrics from mergeable sketches, whose size is fixed regardless of the input row count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import month_start
from waybill.plans.activity.timelines import PERCENTILES, filter_timed_deliveries
from waybill.tables import Table

DAILY_SKETCHES = Table(
    "daily_activity_sketches",
    {
        "order_date": "date",
        "deliveries": "bigint",
        "couriers": "binary",
        "orders": "binary",
    },
)

# 2^14 HyperLogLog buckets take 8 KB and have a standard error of 0.8%.
_HLL_PRECISION_BITS = 14

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# Frequent-item sketches are first merged in this many groups, so that no single task merges every task's sketch.
_MERGE_GROUPS = 256


def build_daily_sketches(facts_df: DataFrame) -> DataFrame:
    """Return the exact delivery count and HyperLogLog sketches of distinct couriers and orders per order date."""

    def build_sketch(column: str) -> Column:
        # Hash first, because the sketch would otherwise ignore empty strings.
        return F.hll_sketch_agg(F.xxhash64(column), _HLL_PRECISION_BITS)

    return facts_df.groupBy(F.col("order_ts").cast("date").alias("order_date")).agg(
        F.count("*").alias("deliveries"),
        build_sketch("courier_id").alias("couriers"),
        build_sketch("order_id").alias("orders"),
    )


def estimate_activity(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct couriers and orders per day, per month and overall from the output of ``build_daily_sketches``."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(
            f"{column}_estimate"
        )

    day, month = F.col("order_date"), F.col("month")
    grain = (
        F.when(day.isNotNull(), "day")
        .when(month.isNotNull(), "month")
        .otherwise("total")
    )
    return (
        sketches_df.withColumn("month", month_start(day))
        .rollup(month, day)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            estimate_distinct("couriers"),
            estimate_distinct("orders"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce(day, month).alias("period_start"),
            "deliveries",
            "couriers_estimate",
            "orders_estimate",
        )
    )


def estimate_duration_quantiles(
    facts_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate delivery time percentiles per month and hour of day. Each result is an observed duration."""
    order_ts = F.col("order_ts")
    quantiles = F.percentile_approx(
        "seconds", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_timed_deliveries(facts_df)
        .groupBy(
            month_start(order_ts).alias("month_start"),
            F.hour(order_ts).alias("order_hour"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            *(
                quantiles[index].alias(f"p{percent}_seconds")
                for index, percent in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitter_couriers(df: DataFrame, share: float) -> DataFrame:
    """Return estimated counts for every courier with at least ``share`` of the rows, and none below ``share / 2``.

    The sketch is sized to keep the count error below ``share / 4`` of the rows, and the threshold is set at
    ``0.75 * share``.
    """
    max_items_tracked = F.lit(round(16 / share))
    top_k = F.lit(round(2 / share))
    partial_sketches_df = df.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("rows"),
        F.call_function(
            "approx_top_k_accumulate", F.col("courier_id"), max_items_tracked
        ).alias("sketch"),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    # Spark cannot merge zero sketches, so group by a constant to produce no rows for an empty input.
    return (
        partial_sketches_df.groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select(
            "rows",
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
        )
        .filter(F.col("count") >= F.col("rows") * (0.75 * share))
        .select(
            F.col("item").alias("courier_id"), F.col("count").alias("rows_estimate")
        )
    )
