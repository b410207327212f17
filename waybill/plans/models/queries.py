"""Predefined model queries. Each trains on the input tables and returns its scores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.marts.ledger import monthly_ledger
from waybill.plans.marts.settlement import get_closed_orders
from waybill.plans.models import couriers, deliveries, forecast
from waybill.plans.period import FORECAST_START, SCORING_START
from waybill.sources.folders import read_table
from waybill.tables import COURIERS, DELIVERIES, ORDERS, TIMESTAMPS


def courier_adjusted_ratings(
    spark: SparkSession, folder: str, *, penalty: float = 10.0
) -> DataFrame:
    """Return each courier's rating adjusted for hour-of-week effects, for a fairer view of pay tiers."""
    return couriers.compute_adjusted_ratings(
        read_table(spark, folder, DELIVERIES), penalty
    )


def courier_segments(
    spark: SparkSession, folder: str, *, segments: int = 5, fewest_deliveries: int = 10
) -> DataFrame:
    """Cluster couriers into segments with similar delivery profiles."""
    return couriers.segment_couriers(
        read_table(spark, folder, DELIVERIES), segments, fewest_deliveries
    )


def flag_unusual_payouts(
    spark: SparkSession, folder: str, *, flag_above: float = 4.0
) -> DataFrame:
    """Return every courier-month with its reward, ranked by how anomalous its ratings, tips or order amounts are."""
    facts = read_table(spark, folder, DELIVERIES)
    return couriers.rank_anomalous_months(
        facts, monthly_ledger(facts, read_table(spark, folder, COURIERS)), flag_above
    )


def predict_delivery_minutes(
    spark: SparkSession, folder: str, *, cut_off: datetime = SCORING_START
) -> DataFrame:
    """Return predicted and actual minutes for deliveries ordered from ``cut_off`` on, training on earlier ones."""
    return deliveries.predict_minutes(read_table(spark, folder, DELIVERIES), cut_off)


def predict_low_rating(
    spark: SparkSession, folder: str, *, cut_off: datetime = SCORING_START
) -> DataFrame:
    """Predict the probability of a rating below 4 for deliveries ordered from ``cut_off`` on, training on earlier ones."""
    return deliveries.predict_low_ratings(
        read_table(spark, folder, DELIVERIES), cut_off
    )


def forecast_restaurant_orders(
    spark: SparkSession, folder: str, *, start: date = FORECAST_START, days: int = 14
) -> DataFrame:
    """Return predicted and actual daily closed orders per restaurant from ``start`` on, training on earlier days."""
    closed_orders = get_closed_orders(
        read_table(spark, folder, ORDERS), read_table(spark, folder, TIMESTAMPS)
    )
    return forecast.forecast_orders(closed_orders, start, days)
