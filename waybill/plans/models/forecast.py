"""Daily forecast of closed orders per restaurant: the restaurant's recent level times a weekly seasonal factor.

Most restaurants have too few orders to estimate their own seasonality, so it is pooled across all of them.
To limit the effect of outliers, seasonality uses medians and the level damps extreme days smoothly without clipping.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.session import materialize

# Exponential decay with a half-life of four weeks.
_DAILY_DECAY = 0.5 ** (1 / 28)

_WEEKDAYS = range(7)


def forecast_orders(closed_orders: DataFrame, start: date, days: int) -> DataFrame:
    """Return predicted and actual orders for ``days`` days from ``start``, for each restaurant with an earlier order.

    The prediction is the median of a Poisson distribution with the forecast mean, which minimises absolute error.
    """
    daily_counts = materialize(
        closed_orders.dropna(subset=["restaurant_id", "settlement_date"])
        .groupBy("restaurant_id", F.col("settlement_date").alias("forecast_date"))
        .agg(F.count("*").alias("actual_orders"))
    )
    # The day before the start has age 0. Days with the same age modulo 7 share a weekday.
    age = F.date_diff(F.lit(start), "forecast_date") - 1
    # Each window partition has only one row per day.
    median_orders = F.median("actual_orders").over(Window.partitionBy("restaurant_id"))
    # The square root stabilises the variance of a Poisson count, and asinh damps large deviations from the median.
    sqrt_median = F.sqrt("median_day")
    weighted_orders = (
        sqrt_median + F.asinh(F.sqrt("actual_orders") - sqrt_median)
    ) ** 2 * F.pow(_DAILY_DECAY, age)
    history = (
        daily_counts.filter(age >= 0)
        .withColumn("median_day", median_orders)
        .withColumns({"age": age, "orders": weighted_orders})
    )

    seasonality = _estimate_weekly_seasonality(history)
    max_age = F.greatest(F.max("age"), F.lit(max(_WEEKDAYS)))
    exposure = sum(
        factor * _total_weekday_weight(weekday, max_age)
        for weekday, factor in enumerate(seasonality)
    )
    levels = history.groupBy("restaurant_id").agg(
        F.zeroifnull(F.try_divide(F.sum("orders"), exposure)).alias("level")
    )

    mean = F.col("level") * F.lit(list(seasonality))[F.pmod(age, F.lit(7))]
    predicted = (
        F.when(mean > 0.5, F.floor(mean + 1 / 3 - 0.02 / mean))
        .otherwise(0)
        .cast("double")
    )
    horizon = F.sequence(F.lit(start), F.lit(start + timedelta(days=days - 1)))
    return (
        levels.withColumn("forecast_date", F.explode(horizon))
        .join(daily_counts.filter(age < 0), ["restaurant_id", "forecast_date"], "left")
        .fillna({"actual_orders": 0})
        .select(
            "restaurant_id",
            "forecast_date",
            "actual_orders",
            predicted.alias("predicted_orders"),
        )
    )


def _total_weekday_weight(weekday: int, max_age: Column) -> Column:
    """Return the geometric sum of one weekday's decay weights up to ``max_age``, including days without orders."""
    weeks = F.floor((max_age - weekday) / 7) + 1
    return (
        _DAILY_DECAY**weekday
        * (1 - F.pow(_DAILY_DECAY, weeks * 7))
        / (1 - _DAILY_DECAY**7)
    )


def _estimate_weekly_seasonality(history: DataFrame) -> Sequence[float]:
    """Return each weekday's median order total across restaurants; unobserved weekdays get the mean of the others.

    Restaurants are weighted by the square root of their volume. A weekday whose median is zero falls back to its mean.
    """
    # Safe to collect: one row per calendar day.
    totals_by_age = dict(
        history.groupBy("age")
        .agg(F.sum(F.col("actual_orders") / F.sqrt("median_day")))
        .collect()
    )
    daily_totals = [
        totals_by_age.get(age, 0.0) for age in range(max(totals_by_age, default=-1) + 1)
    ]
    factors = [
        median(daily_totals[weekday::7]) or fmean(daily_totals[weekday::7])
        for weekday in _WEEKDAYS[: len(daily_totals)]
    ] or [1.0]
    return factors + [fmean(factors)] * (len(_WEEKDAYS) - len(factors))
