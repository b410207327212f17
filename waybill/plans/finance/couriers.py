"""Analyses of courier pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.money import NARROW_TOTAL_TYPE, to_money_total
from waybill.operators.constraints import find_duplicate_keys
from waybill.operators.joins import join_lookup
from waybill.plans.marts.ledger import compute_monthly_tiers, compute_delivery_payouts
from waybill.session import materialize
from waybill.tables import COURIER_MONTH_KEY, SETTLEMENT_PERIOD

_NO_TIER = 0


def compare_ledger_rewards(documented: DataFrame, legacy: DataFrame) -> DataFrame:
    """Return each ledger's total reward and the legacy overpayment for every ``courier_id`` present in both."""
    reward = F.sum("courier_reward_sum").cast(NARROW_TOTAL_TYPE)
    documented_totals = documented.groupBy("courier_id").agg(
        F.count("*").cast("int").alias("months"), reward.alias("written")
    )
    return documented_totals.join(
        legacy.groupBy("courier_id").agg(reward.alias("legacy")), "courier_id"
    ).select(
        "courier_id",
        "months",
        to_money_total(F.col("written")).alias("written_reward"),
        to_money_total(F.col("legacy")).alias("coded_reward"),
        to_money_total(F.col("legacy") - F.col("written")).alias("overpayment"),
    )


def compute_minimum_payout_costs(facts: DataFrame) -> DataFrame:
    """Aggregate payouts by month and tier, including the top-up paid to reach the per-order minimum."""
    top_up = F.col("payout") - F.col("share_payout")
    return (
        compute_delivery_payouts(facts)
        .groupBy(*SETTLEMENT_PERIOD, "tier")
        .agg(
            F.count_distinct("courier_id").alias("couriers"),
            F.count("*").alias("deliveries"),
            F.count_if(top_up > 0).alias("raised_deliveries"),
            to_money_total(F.sum("payout")).alias("payout_sum"),
            to_money_total(F.sum(top_up)).alias("top_up_sum"),
        )
    )


def find_duplicate_payouts(facts: DataFrame) -> DataFrame:
    """Return orders with multiple deliveries, with the total payout and the payout for deliveries after the first."""
    duplicate_order_ids = materialize(
        find_duplicate_keys(facts, ["order_id"]).select("order_id")
    )
    duplicate_deliveries = materialize(
        join_lookup(facts, duplicate_order_ids, ["order_id"], "left_semi")
    )
    first_delivery = F.min_by(
        F.struct("delivery_id", "payout"), F.struct("delivery_ts", "id")
    )
    return (
        compute_delivery_payouts(facts, only=duplicate_deliveries)
        .groupBy("order_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("courier_id").alias("couriers"),
            first_delivery.delivery_id.alias("first_delivery_id"),
            to_money_total(F.sum("payout")).alias("payout_sum"),
            to_money_total(F.sum("payout") - first_delivery.payout).alias(
                "extra_payout_sum"
            ),
        )
    )


def count_tier_transitions(facts: DataFrame) -> DataFrame:
    """Count couriers by month, previous tier and current tier. Tier 0 denotes a month without deliveries."""
    month, tier = F.col("month"), F.col("tier")
    tiers = compute_monthly_tiers(facts).select(
        "courier_id", F.make_date(*SETTLEMENT_PERIOD, F.lit(1)).alias("month"), tier
    )
    tier_entry = F.struct(
        month, F.lit(_NO_TIER).alias("from_tier"), tier.alias("to_tier")
    )
    tier_exit = F.struct(
        F.add_months(month, 1).alias("month"),
        tier.alias("from_tier"),
        F.lit(_NO_TIER).alias("to_tier"),
    )
    max_order_date = facts.agg(F.max("order_ts").cast("date")).scalar()
    return (
        tiers.select("courier_id", F.inline(F.array(tier_entry, tier_exit)))
        .filter(month <= max_order_date)
        .groupBy(
            "courier_id",
            F.year(month).alias("settlement_year"),
            F.month(month).alias("settlement_month"),
        )
        .agg(F.max("from_tier").alias("from_tier"), F.max("to_tier").alias("to_tier"))
        .groupBy(*SETTLEMENT_PERIOD, "from_tier", "to_tier")
        .agg(F.count("*").alias("couriers"))
    )


def rank_top_payouts(ledger: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` largest rewards per month, each with its share of that month's total."""
    reward = F.col("courier_reward_sum")
    rewards = materialize(
        ledger.select(*COURIER_MONTH_KEY, "courier_name", "orders_count", reward)
    )
    monthly_totals = rewards.groupBy(*SETTLEMENT_PERIOD).agg(
        F.sum(reward).cast("double").alias("total")
    )
    # Spark applies the row number limit before the shuffle, so each task shuffles only its top N rows per month.
    rank = F.row_number().over(
        Window.partitionBy(*SETTLEMENT_PERIOD).orderBy(reward.desc(), "courier_id")
    )
    return (
        rewards.withColumn("place", rank)
        .filter(F.col("place") <= top_n)
        .join(monthly_totals, SETTLEMENT_PERIOD)
        .withColumn("reward_share", F.try_divide(reward.cast("double"), "total"))
        .select(
            *SETTLEMENT_PERIOD,
            "place",
            "courier_id",
            "courier_name",
            "orders_count",
            reward,
            "reward_share",
        )
    )
