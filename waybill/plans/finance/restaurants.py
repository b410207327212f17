"""Analyses of restaurant settlements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.money import apply_share, to_money_total
from waybill.functions.pay import STANDARD_PAY_RULES, PayRules
from waybill.functions.times import month_start
from waybill.operators.joins import join_lookup
from waybill.plans.marts.ledger import compute_delivery_payouts
from waybill.plans.marts.settlement import Sales, is_active, is_closed
from waybill.session import materialize
from waybill.tables import RESTAURANT_DAY_KEY, SETTLEMENT_PERIOD


def compute_monthly_margins(
    facts: DataFrame, orders: DataFrame, rules: PayRules = STANDARD_PAY_RULES
) -> DataFrame:
    """Compute processing fees minus courier payouts per restaurant and month, using the latest row per order key."""
    order_restaurants = (
        orders.filter(F.col("order_key").isNotNull())
        .groupBy(F.col("order_key").alias("order_id"))
        .agg(F.max_by("restaurant_id", "id").alias("restaurant_id"))
    )
    order_total = F.sum("order_sum")
    payout_total = F.sum("payout")
    fee = apply_share(order_total, rules.processing_fee)
    return (
        join_lookup(
            compute_delivery_payouts(facts, rules),
            materialize(order_restaurants),
            ["order_id"],
            keys_like=facts,
        )
        .groupBy("restaurant_id", *SETTLEMENT_PERIOD)
        .agg(
            F.count("*").alias("deliveries"),
            to_money_total(order_total).alias("orders_total_sum"),
            to_money_total(fee).alias("order_processing_fee"),
            to_money_total(payout_total).alias("courier_payout_sum"),
            to_money_total(fee - payout_total).alias("margin"),
        )
    )


def summarize_exclusions(sales: Sales, as_of: datetime) -> DataFrame:
    """Aggregate all sale lines by restaurant and the first reason, if any, that excludes them from settlement."""
    restaurants = sales.restaurants.select(
        F.col("id").alias("restaurant_id"),
        is_active(as_of).eqNullSafe(True).alias("is_active"),
    )
    timestamps = sales.timestamps.select(
        F.col("id").alias("timestamp_id"), F.lit(True).alias("has_time")
    )
    orders = sales.orders.select(
        F.col("id").alias("order_id"), "restaurant_id", "timestamp_id", "order_status"
    )
    enriched_orders = join_lookup(
        join_lookup(orders, restaurants, ["restaurant_id"]),
        timestamps,
        ["timestamp_id"],
        keys_like=orders,
    )
    reason = (
        F.when(~is_closed().eqNullSafe(True), "not_closed")
        .when(F.col("is_active").isNull(), "no_restaurant")
        .when(~F.col("is_active"), "restaurant_expired")
        .when(F.col("has_time").isNull(), "no_timestamp")
        .otherwise("settled")
    )
    return (
        sales.lines.groupBy("order_id")
        .agg(F.count("*").alias("line_count"), F.sum("total_sum").alias("total_sum"))
        .join(
            enriched_orders.select("order_id", "restaurant_id", reason.alias("reason")),
            "order_id",
            "left",
        )
        .fillna({"reason": "no_order"})
        .groupBy("reason", "restaurant_id")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("order_id").alias("orders_count"),
            to_money_total(F.sum("total_sum")).alias("total_sum"),
        )
    )


def rollup(report: DataFrame) -> DataFrame:
    """Aggregate the dated report rows at four grains: restaurant and month, restaurant, month, and grand total."""
    amount_columns = [
        "orders_total_sum",
        "order_processing_fee",
        "restaurant_reward_sum",
    ]
    sums = [
        F.sum("orders_count").alias("orders_count"),
        *(to_money_total(F.sum(name)).alias(name) for name in amount_columns),
    ]
    grain = F.lit(["restaurant_month", "restaurant", "month", "total"])[
        F.grouping_id().cast("int")
    ]
    return (
        report.groupBy(
            "restaurant_id", month_start(F.col("settlement_date")).alias("month_start")
        )
        .agg(*sums)
        .cube("restaurant_id", "month_start")
        .agg(grain.alias("grain"), *sums)
        .select(
            "grain", "restaurant_id", "month_start", "orders_count", *amount_columns
        )
    )


def carry_debts_forward(report: DataFrame) -> DataFrame:
    """Compute the daily payable amount, carrying negative rewards forward as debt to offset against later rewards.

    Payments are never clawed back, so the cumulative amount paid is the running maximum of the balance, floored at
    zero. The debt is that amount minus the current balance, so no day depends recursively on the previous day's result.
    """
    # The window input has one row per restaurant and day.
    daily_window = Window.partitionBy("restaurant_id").orderBy("settlement_date")
    reward = F.col("reward")
    balance = F.col("balance")

    def cumulative_paid(frame_end: int) -> Column:
        return F.greatest(
            F.max(balance).over(
                daily_window.rowsBetween(Window.unboundedPreceding, frame_end)
            ),
            F.lit(0),
        )

    paid_before = cumulative_paid(-1)
    paid_after = cumulative_paid(Window.currentRow)
    return (
        report.select(
            *RESTAURANT_DAY_KEY, F.zeroifnull("restaurant_reward_sum").alias("reward")
        )
        .withColumn("balance", F.sum(reward).over(daily_window))
        .select(
            *RESTAURANT_DAY_KEY,
            reward,
            to_money_total(paid_before - (balance - reward)).alias("debt_before"),
            to_money_total(paid_after - paid_before).alias("payable"),
            to_money_total(paid_after - balance).alias("debt_after"),
        )
    )
