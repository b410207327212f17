"""Entry points for history reports. Those that write a table use the warehouse at ``root``, by default a new one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.detail.queries import parse_couriers, parse_deliveries
from waybill.plans.history import changes, names
from waybill.plans.period import WEEKLY_SNAPSHOTS
from waybill.plans.staging.fetching import LOOKBACK
from waybill.sources.folders import read_table
from waybill.sources.warehouse import Warehouse
from waybill.tables import COURIERS, DELIVERIES, RAW_DELIVERIES


def _read_name_versions(spark: SparkSession, folder: str) -> DataFrame:
    return names.build_name_versions(
        read_table(spark, folder, COURIERS), parse_couriers(spark, folder)
    )


def courier_name_history(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Write and return each courier's name history with validity intervals."""
    with Warehouse(spark, root).transaction() as tx:
        tx.replace(
            names.NAME_HISTORY,
            names.with_validity_intervals(_read_name_versions(spark, folder)),
        )
        return tx.read(names.NAME_HISTORY)


def deliveries_with_name_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged delivery with its courier's name as of the order time and the current name."""
    return names.join_names_as_of_order(
        parse_deliveries(spark, folder), _read_name_versions(spark, folder)
    )


def delivery_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the log rows that introduced or corrected a delivery, with what each correction changed."""
    return changes.describe_changes(
        changes.filter_changed_versions(parse_deliveries(spark, folder))
    )


def lookback_coverage(
    spark: SparkSession, folder: str, *, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return the arrival lags of deliveries and corrections, and the share covered by each lookback length."""
    return changes.compute_arrival_lags(
        changes.filter_changed_versions(parse_deliveries(spark, folder)), lookback
    )


def compact_raw_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Drop superseded versions from the raw delivery log, and return the remaining rows with their original ids."""
    warehouse = Warehouse.over(spark, folder, [RAW_DELIVERIES], root)
    changes.compact_log(warehouse)
    return warehouse.read(changes.COMPACTED_LOG).select(
        *RAW_DELIVERIES.columns, "is_valid", "rows_replaced"
    )


def facts_as_of_snapshots(
    spark: SparkSession, folder: str, *, moments: Sequence[datetime] = WEEKLY_SNAPSHOTS
) -> DataFrame:
    """Return point-in-time monthly delivery totals for each snapshot time in ``moments``."""
    return changes.compute_totals_as_of(
        read_table(spark, folder, DELIVERIES), parse_deliveries(spark, folder), moments
    )


def courier_handover_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of couriers whose ratings and payouts are linked by deliveries reassigned between them."""
    return changes.find_handover_groups(
        read_table(spark, folder, DELIVERIES), parse_deliveries(spark, folder)
    )
