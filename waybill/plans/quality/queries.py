"""Predefined data quality reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.canonical import canonicalize_json_object
from waybill.operators.constraints import (
    count_orphans,
    count_violations,
    find_key_conflicts,
)
from waybill.operators.layout import repartition_small_scan
from waybill.plans.marts.constraints import (
    build_ledger_constraints,
    with_duplicate_key_counts,
)
from waybill.plans.marts.ledger import (
    aggregate_courier_months,
    legacy_ledger,
    monthly_ledger,
)
from waybill.plans.quality import checks, reconcile
from waybill.session import materialize
from waybill.sources.folders import read_table
from waybill.sources.payloads import COURIER_RECORD, DELIVERY_RECORD
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    FLAT_DELIVERIES,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RESTAURANTS,
    SALE_LINES,
    TIMESTAMPS,
)

BUSINESS_KEYS = (
    (FLAT_DELIVERIES, "delivery_id"),
    (ORDERS, "order_key"),
    (DELIVERIES, "delivery_id"),
    (COURIERS, "courier_id"),
)

# (child table, foreign key column, parent table, parent key)
FOREIGN_KEYS = (
    (DELIVERIES, "courier_id", COURIERS, "courier_id"),
    (FLAT_DELIVERIES, "courier_id", COURIERS, "courier_id"),
    (ORDERS, "restaurant_id", RESTAURANTS, "id"),
    (ORDERS, "timestamp_id", TIMESTAMPS, "id"),
    (SALE_LINES, "order_id", ORDERS, "id"),
)


def _union_with_label(
    label_col: str, dfs_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, tagging each row with the name of its source in ``label_col``."""
    return reduce(
        DataFrame.unionByName,
        (
            df.select(F.lit(name).alias(label_col), "*")
            for name, df in dfs_by_name.items()
        ),
    )


def check_delivery_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each error in the raw delivery log that would fail a load, by log id and field."""
    return checks.find_payload_errors(
        read_table(spark, folder, RAW_DELIVERIES), DELIVERY_RECORD
    )


def check_courier_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Report each error in the raw courier log that would fail a load, by log id and field."""
    return checks.find_payload_errors(
        read_table(spark, folder, RAW_COURIERS), COURIER_RECORD
    )


def check_delivery_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flat staging rows with a null in a required column or a non-positive rating."""
    return checks.find_delivery_violations(read_table(spark, folder, FLAT_DELIVERIES))


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate business keys and whether their rows are exact duplicates or conflict."""
    conflicts = {}
    for table, key in BUSINESS_KEYS:
        df = read_table(spark, folder, table).withColumnRenamed(key, "key_value")
        conflicts[f"{table.name}.{key}"] = find_key_conflicts(df, ["key_value"])
    return _union_with_label("key_name", conflicts)


def check_ledger_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that violate each ledger table constraint, for both ledger definitions."""
    facts = read_table(spark, folder, DELIVERIES)
    couriers = read_table(spark, folder, COURIERS)
    courier_months = materialize(aggregate_courier_months(facts, couriers))
    violation_counts = {
        name: count_violations(
            with_duplicate_key_counts(
                build_ledger(facts, couriers, months=courier_months)
            ),
            build_ledger_constraints(),
        )
        for name, build_ledger in (
            ("monthly", monthly_ledger),
            ("as_coded", legacy_ledger),
        )
    }
    return _union_with_label("ledger_name", violation_counts)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and orphaned references for each foreign key."""
    orphan_counts = {
        f"{child.name}.{column}": count_orphans(
            read_table(spark, folder, child),
            column,
            read_table(spark, folder, parent),
            key,
        )
        for child, column, parent, key in FOREIGN_KEYS
    }
    return _union_with_label("link_name", orphan_counts)


def unknown_courier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown couriers that block, or will block, the delivery load, and whether the courier log has them yet."""
    tables = (RAW_DELIVERIES, RAW_COURIERS, COURIERS)
    return checks.find_unknown_couriers(
        *(read_table(spark, folder, table) for table in tables)
    )


def reconcile_flat_with_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the deliveries per day that match, differ or exist in only one of flat staging and the fact table."""
    return reconcile.compare_flat_with_facts(
        *(read_table(spark, folder, table) for table in (FLAT_DELIVERIES, DELIVERIES))
    )


def reconcile_orders_with_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each order has both a restaurant record and a courier record, and that their amounts match."""
    tables = (ORDERS, SALE_LINES, DELIVERIES)
    return reconcile.compare_orders_with_deliveries(
        *(read_table(spark, folder, table) for table in tables)
    )


def normalize_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Replace single quotes with double quotes in both raw logs and report JSON validity before and after."""
    logs = {"couriers": RAW_COURIERS, "deliveries": RAW_DELIVERIES}
    normalized = {
        name: checks.check_quote_swap(read_table(spark, folder, log))
        for name, log in logs.items()
    }
    return _union_with_label("log_name", normalized)


def canonical_json(spark: SparkSession, folder: str) -> DataFrame:
    """Return each delivery payload as canonical JSON, so that equal records serialise to the same string."""
    log = repartition_small_scan(read_table(spark, folder, RAW_DELIVERIES), "id")
    return log.select(
        "id", canonicalize_json_object(F.col("object_value")).alias("canonical_value")
    )
