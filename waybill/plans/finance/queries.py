"""Entry points for payout and settlement reports."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.plans.finance import couriers, restaurants
from waybill.plans.marts.ledger import (
    LedgerDefinition,
    legacy_ledger,
    monthly_ledger,
    compute_delivery_payouts,
)
from waybill.plans.marts.settlement import (
    Sales,
    compute_daily_settlements,
    drop_undated_rows,
)
from waybill.plans.period import AS_OF
from waybill.sources.folders import read_table
from waybill.tables import COURIER_MONTH_KEY, COURIERS, DELIVERIES, ORDERS


def _build_ledger(
    spark: SparkSession, folder: str, definition: LedgerDefinition
) -> DataFrame:
    return definition(
        read_table(spark, folder, DELIVERIES), read_table(spark, folder, COURIERS)
    )


def _read_sales(spark: SparkSession, folder: str) -> Sales:
    return Sales.read(partial(read_table, spark, folder))


def delivery_payouts(spark: SparkSession, folder: str) -> DataFrame:
    """Return courier statement line items: each delivery's tier, exact payout and whether the minimum applied."""
    payouts = compute_delivery_payouts(read_table(spark, folder, DELIVERIES))
    at_minimum = (F.col("share_payout") < F.col("payout")).alias("at_minimum")
    return payouts.select(
        "delivery_id", *COURIER_MONTH_KEY, "order_sum", "tier", "payout", at_minimum
    )


def ledger_rule_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Return how much the legacy formula overpays or underpays each known courier against the documented rules."""
    return couriers.compare_ledger_rewards(
        _build_ledger(spark, folder, monthly_ledger),
        _build_ledger(spark, folder, legacy_ledger),
    )


def minimum_payout_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost of the guaranteed per-order minimum by month and tier."""
    return couriers.compute_minimum_payout_costs(read_table(spark, folder, DELIVERIES))


def orders_paid_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Return the orders with more than one paid delivery, and the cost of the extra deliveries."""
    return couriers.find_duplicate_payouts(read_table(spark, folder, DELIVERIES))


def courier_tier_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count monthly transitions between pay tiers, including couriers who start or stop working."""
    return couriers.count_tier_transitions(read_table(spark, folder, DELIVERIES))


def top_couriers_monthly(
    spark: SparkSession, folder: str, *, places: int = 10
) -> DataFrame:
    """Return each month's largest courier rewards, for review before payment."""
    return couriers.rank_top_payouts(
        _build_ledger(spark, folder, monthly_ledger), places
    )


def restaurant_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return the company's margin per restaurant and month, net of courier payouts."""
    return restaurants.compute_monthly_margins(
        read_table(spark, folder, DELIVERIES), read_table(spark, folder, ORDERS)
    )


def settlement_exclusions(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Reconcile all sale lines with the settlement report, grouping them as settled or by exclusion reason."""
    return restaurants.summarize_exclusions(_read_sales(spark, folder), as_of)


def settlement_rollup(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the settlement report's subtotals by restaurant and month, and its grand total."""
    return restaurants.rollup(
        drop_undated_rows(compute_daily_settlements(_read_sales(spark, folder), as_of))
    )


def restaurant_payout_carry_forward(
    spark: SparkSession, folder: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily amount payable to each restaurant, net of debt carried forward from earlier days."""
    return restaurants.carry_debts_forward(
        drop_undated_rows(compute_daily_settlements(_read_sales(spark, folder), as_of))
    )
