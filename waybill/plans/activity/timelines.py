"""Exact metrics over each courier's delivery history.

A fleet's shared account can be a hot key with a large share of all deliveries, so nothing here runs a window over
all of a courier's rows; see ``operators.running``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.money import to_money_total
from waybill.functions.pay import STANDARD_PAY_RULES, PayRules
from waybill.functions.times import (
    END_OF_TIME,
    instant,
    micros_between,
    seconds_between,
    settlement_period,
)
from waybill.operators.joins import join_lookup
from waybill.operators.running import sum_before, sum_overall, with_running_aggregates
from waybill.operators.skew import SLICE_COLUMN, with_slices
from waybill.session import materialize
from waybill.tables import COURIER_MONTH_KEY

PERCENTILES = (50, 90, 99)

_COURIER_KEY = ["courier_id"]


def filter_timed_deliveries(facts_df: DataFrame) -> DataFrame:
    """Keep deliveries completed after their order time, and add their duration in whole ``seconds``."""
    order_ts = F.col("order_ts")
    delivery_ts = F.col("delivery_ts")
    return facts_df.filter(delivery_ts > order_ts).withColumn(
        "seconds", seconds_between(order_ts, delivery_ts)
    )


def with_courier_totals(facts_df: DataFrame) -> DataFrame:
    """Return each delivery with its courier's all-time order count, order total, mean rating and tips."""
    totals_df = facts_df.groupBy("courier_id").agg(
        F.count("*").alias("orders_count"),
        to_money_total(F.sum("order_sum")).alias("orders_total_sum"),
        (F.sum("rate") / F.count("*")).alias("rate_avg"),
        to_money_total(F.sum("tip_sum")).alias("courier_tips_sum"),
    )
    deliveries_df = facts_df.select("delivery_id", "courier_id", "order_ts")
    joined_df = join_lookup(
        deliveries_df, materialize(totals_df), _COURIER_KEY, "inner"
    )
    return joined_df.select(*deliveries_df.columns, *totals_df.columns[1:])


def compute_rolling_ratings(
    facts_df: DataFrame, period: timedelta, rules: PayRules = STANDARD_PAY_RULES
) -> DataFrame:
    """For each delivery, compute the courier's delivery count, mean rating and tier over the trailing period.

    A sliding frame would re-aggregate the whole period for every row. Instead, each delivery emits an entry event at
    its order time, which adds to and reads a running total, and an expiry event one period later, which subtracts
    from it. The within-slice and cross-slice totals share a single shuffle of these events.
    """
    order_ts = F.col("order_ts")
    delivery_id = F.col("delivery_id")
    entry_event = F.struct(order_ts.alias("moment"), delivery_id)
    expiry_event = F.struct(
        (order_ts + F.lit(period)).alias("moment"), F.lit(None).alias("delivery_id")
    )
    events_df = facts_df.select(
        "courier_id", "id", "rate", F.inline(F.array(entry_event, expiry_event))
    )
    events_df = (
        with_slices(events_df, _COURIER_KEY, ["moment", "id"])
        .drop("id")
        .repartition("courier_id", SLICE_COLUMN)
    )

    sign = F.when(delivery_id.isNull(), -1).otherwise(1).cast("bigint")
    deltas = {"deliveries": sign, "rates": sign * F.col("rate")}
    running_window = Window.partitionBy("courier_id", SLICE_COLUMN).orderBy("moment")
    has_ties_in_next_slice = F.col("moment") == F.col("next_moment")
    delivery_count, rating_sum = (
        F.col(name)
        + F.zeroifnull(f"earlier_{name}")
        + F.when(has_ties_in_next_slice, F.col(f"tied_{name}")).otherwise(0)
        for name in deltas
    )
    offsets_df = F.broadcast(_compute_slice_offsets(events_df, deltas))
    return (
        events_df.withColumns(
            {name: F.sum(delta).over(running_window) for name, delta in deltas.items()}
        )
        .filter(delivery_id.isNotNull())
        .join(
            offsets_df,
            F.col("courier_id").eqNullSafe(F.col("hot_id"))
            & (F.col(SLICE_COLUMN) == F.col("hot_slice")),
            "left",
        )
        .select(
            "delivery_id",
            "courier_id",
            F.col("moment").alias("order_ts"),
            delivery_count.alias("period_deliveries"),
            (rating_sum / delivery_count).alias("rolling_rate"),
            rules.tier(rating_sum, delivery_count).alias("tier"),
        )
    )


def _compute_slice_offsets(
    events_df: DataFrame, deltas: Mapping[str, Column]
) -> DataFrame:
    """Sum the deltas that other slices contribute to each slice of a hot courier, in at most ``2 * MAX_SLICES`` rows.

    ``earlier_*`` sums the preceding slices, and ``tied_*`` sums the deltas that later slices have at ``next_moment``.
    """
    hot_event_ts = F.when(F.col(SLICE_COLUMN).isNotNull(), F.col("moment")).alias(
        "moment"
    )
    timestamp_totals_df = events_df.groupBy(
        "courier_id", SLICE_COLUMN, hot_event_ts
    ).agg(*(F.sum(deltas[name]).alias(name) for name in deltas))
    slice_totals_df = timestamp_totals_df.groupBy(
        "courier_id", F.col(SLICE_COLUMN).alias("any_slice")
    ).agg(
        F.max(SLICE_COLUMN).alias(SLICE_COLUMN),
        F.min("moment").alias("first_moment"),
        *(F.sum(name).alias(name) for name in deltas),
        *(F.min_by(name, "moment").alias(f"first_{name}") for name in deltas),
    )
    cross_slice_window = Window.partitionBy("courier_id").orderBy(SLICE_COLUMN)
    preceding_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    tie_window = Window.partitionBy("courier_id", "first_moment").orderBy(
        F.desc(SLICE_COLUMN)
    )
    # Neither this filter nor the null-safe join is pushed down below the events shuffle, so the exchange is reused.
    hot_slices_df = slice_totals_df.filter(F.col(SLICE_COLUMN).isNotNull()).repartition(
        "courier_id"
    )
    return hot_slices_df.withColumns(
        {f"first_{name}": F.sum(f"first_{name}").over(tie_window) for name in deltas}
    ).select(
        F.col("courier_id").alias("hot_id"),
        F.col(SLICE_COLUMN).alias("hot_slice"),
        F.lead("first_moment").over(cross_slice_window).alias("next_moment"),
        *(
            F.sum(name).over(preceding_window).alias(f"earlier_{name}")
            for name in deltas
        ),
        *(
            F.lead(f"first_{name}").over(cross_slice_window).alias(f"tied_{name}")
            for name in deltas
        ),
    )


def sessionize_shifts(facts_df: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group each courier's deliveries into shifts split at gaps longer than ``max_gap``, with start, end and totals.

    Deliveries active in the same time bucket of that length always share a shift, so they are pre-aggregated. The
    windows then process at most one row per bucket, regardless of how many deliveries a courier has.
    """
    shift_start = F.col("shift_start")
    shift_end = F.col("shift_end")
    order_ts = F.col("order_ts")
    end_ts = F.greatest("order_ts", "delivery_ts")
    buckets_df = facts_df.groupBy(
        "courier_id", _time_bucket(order_ts, end_ts, max_gap)
    ).agg(
        F.min(order_ts).alias("shift_start"),
        F.max(end_ts).alias("shift_end"),
        F.count("*").alias("deliveries"),
        F.sum("order_sum").alias("orders_total_sum"),
        F.sum("tip_sum").alias("tips_sum"),
    )
    courier_window = Window.partitionBy("courier_id").orderBy(shift_start)
    max_previous_end = F.max(shift_end).over(
        courier_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets_df.withColumn(
            "opening",
            F.when(shift_start <= max_previous_end + F.lit(max_gap), None).otherwise(
                shift_start
            ),
        )
        .withColumn("shift_start", F.max("opening").over(courier_window))
        .groupBy("courier_id", shift_start)
        .agg(
            F.max(shift_end).alias("shift_end"),
            F.sum("deliveries").alias("deliveries"),
            *(
                to_money_total(F.sum(name)).alias(name)
                for name in ("orders_total_sum", "tips_sum")
            ),
        )
    )


def _time_bucket(start_ts: Column, end_ts: Column, bucket_size: timedelta) -> Column:
    """Return a time bucket of ``bucket_size`` in which the delivery is active, counted back from ``END_OF_TIME``.

    A delivery that extends from its first bucket into the next is assigned to the even-numbered one. Adjacent
    deliveries then tend to share a bucket, which leaves fewer partial aggregates to shuffle.
    """
    microsecond = timedelta(microseconds=1)
    bucket_micros = max(bucket_size // microsecond, 1)
    micros = micros_between(start_ts, instant(END_OF_TIME))
    micros_to_bucket_end = F.pmod(micros, F.lit(bucket_micros))
    crosses_boundary = end_ts - start_ts > micros_to_bucket_end * F.lit(microsecond)
    return micros - F.when(
        crosses_boundary, F.pmod(micros, F.lit(2 * bucket_micros))
    ).otherwise(micros_to_bucket_end)


def compute_peak_concurrency(facts_df: DataFrame) -> DataFrame:
    """Compute each courier's maximum number of concurrent deliveries and when it was first reached."""
    start_event = F.struct(F.col("order_ts").alias("moment"), F.lit(1).alias("step"))
    end_event = F.struct(F.col("delivery_ts").alias("moment"), F.lit(-1).alias("step"))
    events_df = filter_timed_deliveries(facts_df).select(
        "courier_id", "id", F.inline(F.array(start_event, end_event))
    )

    # End events sort before start events at the same timestamp, so back-to-back deliveries do not overlap.
    order = ["moment", "step", "id"]
    running_df = with_running_aggregates(
        with_slices(events_df, _COURIER_KEY, order),
        _COURIER_KEY,
        order,
        others=sum_before(F.col("step")),
    )
    first_peak = F.min(F.struct((-F.col("others")).alias("rank"), "moment"))
    return (
        running_df.filter(F.col("step") == 1)
        .groupBy("courier_id")
        .agg(
            F.count("*").alias("deliveries"),
            (F.max("others") + 1).alias("peak_open"),
            first_peak.moment.alias("peak_ts"),
        )
    )


def compute_duration_percentiles(
    facts_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute exact nearest-rank percentiles of delivery time per courier and month."""
    order = ["seconds", "id"]
    durations_df = filter_timed_deliveries(facts_df).select(
        "courier_id", *settlement_period("order_ts"), *order
    )
    ranked_df = with_running_aggregates(
        with_slices(durations_df, COURIER_MONTH_KEY, order),
        COURIER_MONTH_KEY,
        order,
        faster=sum_before(F.lit(1)),
        total=sum_overall(F.lit(1)),
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = (F.col("faster") + 1) * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, F.col("seconds"))).alias(
            f"p{percent}_seconds"
        )

    return ranked_df.groupBy(*COURIER_MONTH_KEY).agg(
        F.count("*").alias("deliveries"), *map(compute_percentile, percentiles)
    )
