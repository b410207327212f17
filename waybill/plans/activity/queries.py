"""Entry points for courier activity reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.activity import sketches, timelines
from waybill.sources.folders import read_table
from waybill.sources.payloads import DELIVERY_RECORD, parse_log
from waybill.sources.warehouse import Warehouse
from waybill.tables import DELIVERIES, RAW_DELIVERIES


def courier_totals_per_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return every delivery with its courier's all-time totals."""
    return timelines.with_courier_totals(read_table(spark, folder, DELIVERIES))


def courier_rolling_rating(
    spark: SparkSession, folder: str, *, period: timedelta = timedelta(days=30)
) -> DataFrame:
    """Return, for each delivery, the courier's mean rating over the trailing period and the corresponding pay tier."""
    return timelines.compute_rolling_ratings(
        read_table(spark, folder, DELIVERIES), period
    )


def courier_shifts(
    spark: SparkSession, folder: str, *, longest_break: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Sessionize each courier's deliveries into shifts by inactivity gap, with order and tip totals per shift."""
    return timelines.sessionize_shifts(
        read_table(spark, folder, DELIVERIES), longest_break
    )


def courier_peak_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return each courier's peak number of concurrent deliveries. A high value suggests a shared account."""
    return timelines.compute_peak_concurrency(read_table(spark, folder, DELIVERIES))


def delivery_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact p50, p90 and p99 delivery time per courier and month."""
    return timelines.compute_duration_percentiles(read_table(spark, folder, DELIVERIES))


def approx_active_couriers(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Write daily sketches to ``root`` and use them to estimate distinct couriers and orders per day, month and overall."""
    with Warehouse(spark, root).transaction() as tx:
        tx.replace(
            sketches.DAILY_SKETCHES,
            sketches.build_daily_sketches(read_table(spark, folder, DELIVERIES)),
        )
        return sketches.estimate_activity(tx.read(sketches.DAILY_SKETCHES))


def approx_delivery_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate p50, p90 and p99 delivery time per month and hour of day."""
    return sketches.estimate_duration_quantiles(read_table(spark, folder, DELIVERIES))


def approx_heavy_couriers(
    spark: SparkSession, folder: str, *, share: float = 0.002
) -> DataFrame:
    """Find couriers that account for at least ``share`` of the raw delivery log, in one pass without shuffling by key."""
    valid_df = parse_log(
        read_table(spark, folder, RAW_DELIVERIES), DELIVERY_RECORD.only("courier_id")
    ).filter("is_valid")
    return sketches.find_heavy_hitter_couriers(valid_df, share)
