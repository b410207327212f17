"""The settlement report: the daily amount owed to each active restaurant for its closed orders.

Sale lines are aggregated per order before any join, which avoids a distinct count of orders. The restaurant
dimension is joined last, to the daily totals, so a restaurant with most of the orders is never a hot join key.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import NARROW_TOTAL_TYPE, apply_share
from waybill.functions.pay import STANDARD_PAY_RULES, PayRules
from waybill.functions.times import instant
from waybill.operators.joins import join_lookup
from waybill.session import materialize_with_metrics
from waybill.tables import (
    ORDERS,
    RESTAURANT_DAY_KEY,
    RESTAURANTS,
    SALE_LINES,
    SETTLEMENTS,
    TIMESTAMPS,
    Table,
)

log = logging.getLogger(__name__)

SALES_TABLES = (SALE_LINES, ORDERS, RESTAURANTS, TIMESTAMPS)

MEASURE_COLUMNS = [
    column
    for column in SETTLEMENTS.columns
    if column not in (*RESTAURANT_DAY_KEY, "restaurant_name")
]

# Unrounded, additive sums. The reward includes only lines where both the price and the bonus payment are non-null.
AMOUNT_COLUMNS = [
    "total_sum",
    "bonus_payment",
    "bonus_grant",
    "rewarded_total",
    "rewarded_bonus",
]


@dataclass(frozen=True)
class Sales:
    """The sale lines and their three dimensions."""

    lines: DataFrame
    orders: DataFrame
    restaurants: DataFrame
    timestamps: DataFrame

    @classmethod
    def read(cls, reader: Callable[[Table], DataFrame]) -> Sales:
        return cls(*(reader(table) for table in SALES_TABLES))


def is_closed() -> Column:
    """Return a predicate for closed orders. The status must match exactly."""
    return F.col("order_status") == "CLOSED"


def is_active(as_of: datetime) -> Column:
    """Return a predicate for restaurant rows that have not expired at ``as_of``."""
    return F.col("active_to") > instant(as_of)


def aggregate_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate sale lines into the ``AMOUNT_COLUMNS`` per order, with an ``orders_count`` of 1."""
    total = F.col("total_sum")
    bonus = F.col("bonus_payment")
    return lines.groupBy("order_id").agg(
        F.lit(1).alias("orders_count"),
        F.sum(total).alias("total_sum"),
        F.sum(bonus).alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
        F.sum(F.when(bonus.isNotNull(), total)).alias("rewarded_total"),
        F.sum(F.when(total.isNotNull(), bonus)).alias("rewarded_bonus"),
    )


def get_closed_orders(orders: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return the ``order_id``, restaurant and ``settlement_date`` of closed orders that match the time dimension."""
    closed_orders = orders.filter(is_closed()).select(
        F.col("id").alias("order_id"), "restaurant_id", "timestamp_id"
    )
    dates = timestamps.select(
        F.col("id").alias("timestamp_id"), F.col("order_date").alias("settlement_date")
    )
    return join_lookup(closed_orders, dates, ["timestamp_id"], "inner").drop(
        "timestamp_id"
    )


def daily_totals(amounts: DataFrame) -> DataFrame:
    """Sum ``orders_count`` and the ``AMOUNT_COLUMNS`` per restaurant and day."""
    sums = [
        F.sum(column).cast(NARROW_TOTAL_TYPE).alias(column) for column in AMOUNT_COLUMNS
    ]
    return amounts.groupBy(*RESTAURANT_DAY_KEY).agg(
        F.sum("orders_count").alias("orders_count"), *sums
    )


def build_report_rows(
    totals: DataFrame,
    restaurants: DataFrame,
    as_of: datetime,
    rules: PayRules = STANDARD_PAY_RULES,
) -> DataFrame:
    """Build report rows from ``daily_totals`` for the restaurants that are active at ``as_of``.

    A measure that overflows its column type is set to null and logged as an error.
    """
    active_restaurants = restaurants.filter(is_active(as_of)).select(
        F.col("id").alias("restaurant_id"), "restaurant_name"
    )
    reward = apply_share(F.col("rewarded_total"), 1 - rules.processing_fee) - F.col(
        "rewarded_bonus"
    )
    measures = {
        "orders_count": F.col("orders_count"),
        "orders_total_sum": F.col("total_sum"),
        "orders_bonus_payment_sum": F.col("bonus_payment"),
        "orders_bonus_granted_sum": F.col("bonus_grant"),
        "order_processing_fee": apply_share(F.col("total_sum"), rules.processing_fee),
        "restaurant_reward_sum": reward,
    }
    cast_measures = {
        name: value.try_cast(SETTLEMENTS.types[name])
        for name, value in measures.items()
    }
    has_overflow = F.greatest(
        *(
            measures[name].isNotNull() & cast_measures[name].isNull()
            for name in measures
        )
    )
    rows = totals.join(active_restaurants, "restaurant_id").withColumns(
        {**cast_measures, "overflows": has_overflow}
    )
    overflow_key = F.when(F.col("overflows"), F.concat_ws(" on ", *RESTAURANT_DAY_KEY))
    report, (overflow_count, sample_key) = materialize_with_metrics(
        rows.select(*SETTLEMENTS.columns, "overflows"),
        F.count(overflow_key),
        F.min(overflow_key),
    )
    if overflow_count:
        log.error(
            "%s settlement rows have a total too large for its column, such as restaurant %s",
            overflow_count,
            sample_key,
        )
    return report.drop("overflows")


def compute_daily_settlements(
    sales: Sales, as_of: datetime, rules: PayRules = STANDARD_PAY_RULES
) -> DataFrame:
    """Compute the settlement report. Each restaurant is owed its sales net of the processing fee and bonus payments.

    Orders with a null date in the time dimension form one row per restaurant with a null ``settlement_date``.
    """
    totals = daily_totals(
        aggregate_order_totals(sales.lines).join(
            get_closed_orders(sales.orders, sales.timestamps), "order_id"
        )
    )
    return build_report_rows(totals, sales.restaurants, as_of, rules)


def drop_undated_rows(report: DataFrame) -> DataFrame:
    """Drop rows with a null ``settlement_date``, which lack the key needed for upserts and payment."""
    return report.filter(F.col("settlement_date").isNotNull())
