"""Reconciliation of tables that describe the same deliveries. Each side is reduced to one row per key before the join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import to_money_total
from waybill.plans.marts.settlement import is_closed
from waybill.tables import CORRECTABLE_COLUMNS, FLAT_DELIVERIES


def compare_flat_with_facts(flat_deliveries: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the deliveries per order date that match, differ or exist in only one of the tables."""
    values = F.struct(
        *(
            F.col(name).cast(FLAT_DELIVERIES.types[name]).alias(name)
            for name in CORRECTABLE_COLUMNS
        )
    )
    # All rows of a delivery match the fact row if and only if both their min and max do.
    staged = (
        flat_deliveries.filter(F.col("delivery_id").isNotNull())
        .groupBy("delivery_id")
        .agg(
            F.count("*").alias("flat_rows"),
            F.min("order_ts").alias("earliest_ts"),
            F.when(F.min(values) == F.max(values), F.min(values)).alias("only_version"),
        )
    )
    match_status = (
        F.when(F.col("fact").isNull(), "only_flat")
        .when(F.col("flat_rows").isNull(), "only_fact")
        .when(F.col("only_version") == F.col("fact"), "equal")
        .otherwise("differs")
    )
    return (
        staged.join(
            facts.select("delivery_id", values.alias("fact")), "delivery_id", "full"
        )
        .groupBy(
            F.coalesce("fact.order_ts", "earliest_ts").cast("date").alias("order_date"),
            match_status.alias("finding"),
        )
        .agg(
            F.count("*").alias("deliveries"),
            F.zeroifnull(F.sum("flat_rows")).alias("flat_rows"),
        )
    )


def compare_orders_with_deliveries(
    orders: DataFrame, sale_lines: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return, per order key, the amounts that the restaurant and courier are paid on, and the first discrepancy."""
    line_totals = sale_lines.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("total_sum").alias("total_sum")
    )
    order_summary = (
        orders.filter(F.col("order_key").isNotNull())
        .join(line_totals, "id", "left")
        .groupBy("order_key")
        .agg(
            F.count("*").alias("order_rows"),
            to_money_total(F.sum("total_sum")).alias("lines_total"),
            F.count_if(is_closed()).alias("closed_rows"),
        )
    )
    delivery_summary = facts.groupBy(F.col("order_id").alias("order_key")).agg(
        F.count("*").alias("deliveries"),
        F.max_by("order_sum", "id").alias("delivered_sum"),
    )
    match_status = (
        F.when(F.col("order_rows") == 0, "no_order")
        .when(F.col("deliveries") == 0, "no_delivery")
        .when(F.col("closed_rows") == 0, "not_closed")
        .when(F.col("lines_total").isNull(), "no_amount")
        .when(F.col("lines_total") != F.col("delivered_sum"), "amount_differs")
        .otherwise("ok")
    )
    return (
        order_summary.join(delivery_summary, "order_key", "full")
        .fillna({"order_rows": 0, "deliveries": 0})
        .select(
            "order_key",
            "order_rows",
            "deliveries",
            "lines_total",
            "delivered_sum",
            match_status.alias("finding"),
        )
    )
