"""The courier ledger: one row per courier and order month.

There are two definitions. ``monthly_ledger`` follows the documented pay rules and should be used for payouts.
``legacy_ledger`` preserves the formula of earlier payouts, so that they can be reproduced and compared.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.money import NARROW_TOTAL_TYPE, apply_share, to_money
from waybill.functions.pay import STANDARD_PAY_RULES, PayRules, PayTier
from waybill.functions.times import settlement_period
from waybill.operators.joins import join_lookup
from waybill.session import materialize
from waybill.tables import COURIER_MONTH_KEY, SETTLEMENT_PERIOD

# Takes the delivery facts and the courier dimension, and returns ledger rows.
LedgerDefinition = Callable[[DataFrame, DataFrame], DataFrame]

# The legacy formula's single minimum on a courier's total payout, and the mean rating that none of its tiers covers.
_LEGACY_MIN_PAYOUT = Decimal("100")
_LEGACY_UNPAID_RATING = Decimal("4.9")


def _total_aggregates() -> dict[str, Column]:
    return {
        "deliveries": F.count("*"),
        "rate_sum": F.sum("rate"),
        "order_total": F.sum("order_sum"),
        "tip_total": F.sum("tip_sum"),
    }


def _aggregate_by_courier_month(
    facts: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    grouped = facts.groupBy("courier_id", *settlement_period("order_ts"))
    return grouped.agg(*(value.alias(name) for name, value in aggregates.items()))


def _measure_columns(payout: Column, reward: Column, rules: PayRules) -> list[Column]:
    """Build the ledger's seven measures from the ``_total_aggregates`` columns and the unrounded payout and reward."""
    mean_rate = F.col("rate_sum").cast("decimal(20,0)") / F.col("deliveries")
    return [
        F.col("deliveries").try_cast("int").alias("orders_count"),
        to_money(F.col("order_total")).alias("orders_total_sum"),
        mean_rate.try_cast("decimal(2,1)").alias("rate_avg"),
        to_money(apply_share(F.col("order_total"), rules.processing_fee)).alias(
            "order_processing_fee"
        ),
        to_money(payout).alias("courier_order_sum"),
        to_money(F.col("tip_total")).alias("courier_tips_sum"),
        to_money(reward).alias("courier_reward_sum"),
    ]


def _compute_monthly_payouts(facts: DataFrame, rules: PayRules) -> DataFrame:
    """Compute ``_total_aggregates`` and the unrounded ``payout`` per courier-month under the documented pay rules."""

    def compute_tier_payout(tier: PayTier) -> Column:
        is_below_minimum = F.col("order_sum") < tier.break_even
        share_base = F.zeroifnull(F.sum(F.when(~is_below_minimum, F.col("order_sum"))))
        return (
            apply_share(share_base, tier.share)
            + F.count_if(is_below_minimum) * tier.minimum
        )

    totals = _total_aggregates()
    payout = rules.by_tier(
        rules.tier(totals["rate_sum"], totals["deliveries"]), compute_tier_payout
    )
    return _aggregate_by_courier_month(facts, {**totals, "payout": payout})


def _with_courier_details(months: DataFrame, couriers: DataFrame) -> DataFrame:
    """Add each courier's all-time totals, plus their ``id``, name and row count (``listings``) from the dimension."""
    # The window runs over monthly aggregates, not deliveries. The join needs the same partitioning and sort order.
    courier_window = Window.partitionBy("courier_id")
    all_time_totals = {
        f"all_time_{name}": F.sum(name).over(courier_window)
        for name in _total_aggregates()
    }
    courier_details = couriers.select(
        "id",
        "courier_id",
        "courier_name",
        F.count("*").over(courier_window).alias("listings"),
    )
    return months.withColumns(all_time_totals).join(
        courier_details, "courier_id", "left"
    )


def aggregate_courier_months(
    facts: DataFrame, couriers: DataFrame, rules: PayRules = STANDARD_PAY_RULES
) -> DataFrame:
    """Compute the courier-month totals and courier details that both ledgers are built from.

    To build both ledgers in one scan of the facts, checkpoint the result and pass it to each as ``months``, along
    with the same arguments.
    """
    return _with_courier_details(_compute_monthly_payouts(facts, rules), couriers)


def monthly_ledger(
    facts: DataFrame,
    couriers: DataFrame,
    rules: PayRules = STANDARD_PAY_RULES,
    months: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger, paying each delivery by its courier's monthly rating tier and adding tips net of transfer fee.

    The tier depends on the mean rating of the whole month. Rather than join it back to the deliveries, one
    aggregation computes the payout for every tier and then selects the applicable one. The facts are scanned once
    and only partial sums are shuffled, regardless of courier skew. For ``months``, see ``aggregate_courier_months``.
    """
    if months is None:
        months = _compute_monthly_payouts(facts, rules).join(
            couriers.select("courier_id", "courier_name"), "courier_id", "left"
        )
    reward = F.col("payout") + apply_share(F.col("tip_total"), 1 - rules.transfer_fee)
    return months.select(
        "courier_id",
        "courier_name",
        *SETTLEMENT_PERIOD,
        *_measure_columns(F.col("payout"), reward, rules),
    )


def legacy_ledger(
    facts: DataFrame,
    couriers: DataFrame,
    rules: PayRules = STANDARD_PAY_RULES,
    months: DataFrame | None = None,
) -> DataFrame:
    """Build the ledger with the legacy formula, preserving its deviations from the documented pay rules.

    Every month repeats the courier's all-time measures. A single minimum on the total replaces the per-order
    minimums. The transfer fee is also deducted from the payout. A mean rating of exactly 4.9 gives a null payout.
    Couriers missing from the dimension have a null id, and their identical rows are deduplicated. For ``months``,
    see ``aggregate_courier_months``.
    """
    totals = _total_aggregates()
    rate_sum = F.col("rate_sum")
    deliveries = F.col("deliveries")
    share_payout = apply_share(
        F.col("order_total"), rules.share(rules.tier(rate_sum, deliveries))
    )
    payout = F.when(
        rate_sum != deliveries * _LEGACY_UNPAID_RATING,
        F.greatest(share_payout, F.lit(_LEGACY_MIN_PAYOUT)),
    )
    reward = (payout + F.col("tip_total").cast(NARROW_TOTAL_TYPE)) * (
        1 - rules.transfer_fee
    )
    matched_id = F.when(F.col("id").isNotNull(), F.col("courier_id")).alias(
        "courier_id"
    )

    def build_ledger_rows(df: DataFrame) -> DataFrame:
        all_time_df = df.withColumns(
            {name: F.col(f"all_time_{name}") for name in totals}
        )
        return all_time_df.select(
            matched_id,
            "courier_name",
            *SETTLEMENT_PERIOD,
            *_measure_columns(payout, reward, rules),
        )

    if months is None:
        return build_ledger_rows(
            _with_courier_details(_aggregate_by_courier_month(facts, totals), couriers)
        ).distinct()
    # Rows of couriers with exactly one dimension row are already unique. A checkpoint is cheap to read twice, so
    # they can skip the shuffle for distinct().
    has_single_match = F.col("id").isNotNull() & (F.col("listings") == 1)
    return build_ledger_rows(months.filter(has_single_match)).unionByName(
        build_ledger_rows(months.filter(~has_single_match)).distinct()
    )


def compute_monthly_tiers(
    facts: DataFrame, rules: PayRules = STANDARD_PAY_RULES
) -> DataFrame:
    """Compute the pay ``tier`` for each courier-month that has a delivery."""
    return _aggregate_by_courier_month(
        facts, {"tier": rules.tier(F.sum("rate"), F.count("*"))}
    )


def compute_delivery_payouts(
    facts: DataFrame,
    rules: PayRules = STANDARD_PAY_RULES,
    only: DataFrame | None = None,
) -> DataFrame:
    """Add the period, ``tier``, ``share_payout`` and unrounded ``payout`` to the facts, or to the subset ``only``.

    ``share_payout`` is the tier's share of the order, and ``payout`` is the greater of that and the tier's minimum.
    """
    facts_with_period = (facts if only is None else only).select(
        "*", *settlement_period("order_ts")
    )
    return (
        join_lookup(
            facts_with_period,
            materialize(compute_monthly_tiers(facts, rules)),
            COURIER_MONTH_KEY,
            "inner",
        )
        .withColumn(
            "share_payout",
            (rules.share(F.col("tier")) * F.col("order_sum")).cast("decimal(21,7)"),
        )
        .withColumn("payout", F.greatest("share_payout", rules.minimum(F.col("tier"))))
    )


def compute_ledger_adjustments(
    old_ledger: DataFrame, new_ledger: DataFrame
) -> DataFrame:
    """Return courier-months whose count or reward differs between two ledgers, with the amount to pay or recover."""

    def select_measures_as(ledger: DataFrame, alias: str) -> DataFrame:
        count = F.col("orders_count")
        reward = F.col("courier_reward_sum")
        return ledger.select(
            *COURIER_MONTH_KEY,
            F.struct(count.alias("orders"), reward.alias("reward")).alias(alias),
        )

    before, after = F.col("before"), F.col("after")
    return (
        select_measures_as(old_ledger, "before")
        .join(select_measures_as(new_ledger, "after"), COURIER_MONTH_KEY, "full")
        .filter(~before.eqNullSafe(after))
        .select(
            *COURIER_MONTH_KEY,
            F.when(before.isNull(), "added")
            .when(after.isNull(), "removed")
            .otherwise("changed")
            .alias("change_kind"),
            before.orders.alias("old_orders_count"),
            after.orders.alias("new_orders_count"),
            before.reward.alias("old_reward_sum"),
            after.reward.alias("new_reward_sum"),
            to_money(F.zeroifnull(after.reward) - F.zeroifnull(before.reward)).alias(
                "adjustment"
            ),
        )
    )
