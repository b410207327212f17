"""Streaming monitors for delivery log ingestion metrics and low courier ratings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.pay import STANDARD_PAY_RULES
from waybill.functions.times import month_start
from waybill.operators.joins import broadcast_if_small
from waybill.plans.staging.fetching import LOOKBACK
from waybill.session import materialize
from waybill.sources.payloads import DELIVERY_RECORD, parse_log
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL, merge_batch, start_stream
from waybill.tables import Table

INGESTION_METRICS = Table(
    "intake_windows",
    {
        "window_start": "timestamp_ntz",
        "log_rows": "bigint",
        "invalid_rows": "bigint",
        "stale_rows": "bigint",
        "max_id": "bigint",
    },
    dated_by="window_start",
)

RATING_ALERTS = Table(
    "low_rating_alerts",
    {
        "courier_id": "string",
        "window_start": "timestamp_ntz",
        "deliveries": "bigint",
        "rate_avg": "double",
    },
    dated_by="window_start",
)

_DAILY_RATINGS = Table(
    "daily_courier_ratings",
    {
        "courier_id": "string",
        "order_date": "date",
        "deliveries": "bigint",
        "rate_sum": "bigint",
    },
    dated_by="order_date",
)

ALERT_WINDOW_DAYS = 7
MIN_ALERT_DELIVERIES = 3


def start_ingestion_metrics_stream(
    warehouse: Warehouse,
    delivery_log: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
    lookback: timedelta = LOOKBACK,
) -> StreamingQuery:
    """Count total, invalid and stale (older than ``lookback``) rows per 15-minute window of ingestion time.

    This uses a standard streaming aggregation: even without a watermark, state grows by only 96 small rows per day.
    """
    is_stale = F.col("is_valid") & (
        F.col("update_ts") - F.col("order_ts") > F.lit(lookback)
    )
    metrics = (
        parse_log(delivery_log, DELIVERY_RECORD)
        .groupBy(F.window("update_ts", "15 minutes"))
        .agg(
            F.count("*").alias("log_rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
            F.count_if(is_stale).alias("stale_rows"),
            F.max("id").alias("max_id"),
        )
        .withColumn("window_start", F.col("window.start"))
    )

    def upsert_metrics(tx: Transaction, batch: DataFrame) -> None:
        tx.upsert(INGESTION_METRICS, materialize(batch), ["window_start"])

    return start_stream(
        metrics, warehouse, INGESTION_METRICS.name, upsert_metrics, every
    )


def start_rating_alerts_stream(
    warehouse: Warehouse, facts: DataFrame, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain an alert for each courier and 7-day sliding window whose average rating is in the lowest pay tier.

    Late-arriving facts can retract an alert. State is one row per courier per day, a seventh of what a sliding
    window aggregation would store.
    """
    return start_stream(facts, warehouse, RATING_ALERTS.name, _update_alerts, every)


def _aggregate_ratings(df: DataFrame, period_column: str) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("deliveries", "rate_sum")]
    return df.groupBy("courier_id", period_column).agg(*sums)


def _explode_months(
    date_ranges: DataFrame, end_date: Column, output_column: str
) -> DataFrame:
    month_starts = F.sequence(
        month_start(F.col("first_start")),
        month_start(end_date),
        F.expr("INTERVAL 1 MONTH"),
    )
    return date_ranges.select(F.explode(month_starts).alias(output_column))


def _update_alerts(tx: Transaction, facts: DataFrame) -> None:
    order_date = F.col("order_date")
    max_offset = ALERT_WINDOW_DAYS - 1
    ratings = facts.withColumns(
        {
            "order_date": F.col("order_ts").cast("date"),
            "deliveries": F.lit(1),
            "rate_sum": F.col("rate"),
        }
    )
    keys = ["courier_id", "order_date"]
    updated_ratings = merge_batch(
        tx,
        _DAILY_RATINGS,
        ratings,
        keys,
        lambda df: _aggregate_ratings(df, "order_date"),
    )

    # For each courier, find the start dates of the first and last windows that contain an updated day.
    affected_ranges = materialize(
        updated_ratings.groupBy("courier_id").agg(
            (F.min(order_date) - max_offset).alias("first_start"),
            F.max(order_date).alias("last_start"),
        )
    )
    range_lookup = broadcast_if_small(affected_ranges)
    is_affected = (
        F.col("window_start")
        .cast("date")
        .between(F.col("first_start"), F.col("last_start"))
    )

    daily_ratings = tx.read(
        _DAILY_RATINGS,
        months_of=_explode_months(
            affected_ranges, F.col("last_start") + max_offset, "order_date"
        ),
    )
    # Repartition by courier first, so the shuffle happens before each day is exploded into its seven windows.
    windowed_ratings = (
        daily_ratings.join(range_lookup, "courier_id")
        .filter(
            order_date.between(F.col("first_start"), F.col("last_start") + max_offset)
        )
        .repartition("courier_id")
        .withColumn(
            "window_start",
            F.explode(
                F.array(*(order_date - offset for offset in range(ALERT_WINDOW_DAYS)))
            ),
        )
        .filter(is_affected)
    )
    deliveries = F.col("deliveries")
    rate_sum = F.col("rate_sum")
    alerts = (
        _aggregate_ratings(windowed_ratings, "window_start")
        .filter(
            (deliveries >= MIN_ALERT_DELIVERIES)
            & (rate_sum < deliveries * STANDARD_PAY_RULES.tiers[0].rated_below)
        )
        .withColumns(
            {
                "window_start": F.col("window_start").cast("timestamp_ntz"),
                "rate_avg": rate_sum / deliveries,
            }
        )
        .select(RATING_ALERTS.columns)
    )

    def replace_affected_alerts(existing: DataFrame) -> DataFrame:
        unaffected = existing.join(range_lookup, "courier_id", "left").filter(
            ~is_affected.eqNullSafe(True)
        )
        return unaffected.select(RATING_ALERTS.columns).unionByName(alerts)

    tx.rewrite(
        RATING_ALERTS,
        _explode_months(affected_ranges, F.col("last_start"), "window_start"),
        replace_affected_alerts,
    )
