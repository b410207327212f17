"""Entry points for mart jobs. They write their tables to the warehouse at ``root``, by default a new one."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.plans.detail import loads
from waybill.plans.end_to_end import run_warehouse
from waybill.plans.marts import payout_files, refresh, restatement
from waybill.plans.marts.ledger import LedgerDefinition, legacy_ledger, monthly_ledger
from waybill.plans.marts.running_ledger import (
    RUNNING_LEDGER,
    get_last_refresh_no,
    refresh_running_ledger,
)
from waybill.plans.marts.settlement import (
    SALES_TABLES,
    Sales,
    compute_daily_settlements,
)
from waybill.plans.period import AS_OF
from waybill.sources.folders import literal_rows
from waybill.sources.warehouse import Warehouse
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    FEED_PAGES,
    LEDGER,
    LEDGER_COLUMNS,
    SETTLEMENTS,
)


def courier_ledger_monthly(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return monthly courier payouts under the documented pay rules, storing them if the ledger constraints pass."""
    with Warehouse.over(
        spark, folder, [DELIVERIES, COURIERS], root
    ).transaction() as tx:
        return refresh.rebuild_ledger(tx, monthly_ledger).rows


def courier_ledger_as_coded(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return the ledger under the legacy all-time formula, storing it if the ledger constraints pass."""
    with Warehouse.over(
        spark, folder, [DELIVERIES, COURIERS], root
    ).transaction() as tx:
        return refresh.rebuild_ledger(tx, legacy_ledger).rows


def settlement_report(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Write and return the daily amounts owed to the restaurants that are active at ``as_of``."""
    with Warehouse.over(spark, folder, SALES_TABLES, root).transaction() as tx:
        tx.replace(SETTLEMENTS, compute_daily_settlements(Sales.read(tx.read), as_of))
        return tx.read(SETTLEMENTS)


def merge_settlement_report(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Upsert the settlement report, preserving stored restaurant names and stored rows that no longer qualify."""
    with Warehouse.over(spark, folder, SALES_TABLES, root).transaction() as tx:
        refresh.merge_settlements(
            tx, compute_daily_settlements(Sales.read(tx.read), as_of)
        )
        return tx.read(SETTLEMENTS)


def refresh_marts(
    spark: SparkSession,
    folder: str,
    *,
    definitions: Sequence[LedgerDefinition] = (legacy_ledger, monthly_ledger),
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Run the mart job once per ledger definition, and return each run's commit status, row counts and totals."""
    warehouse = Warehouse.over(
        spark, folder, [*SALES_TABLES, DELIVERIES, COURIERS], root
    )

    def run_refresh(run_no: int, definition: LedgerDefinition) -> dict[str, object]:
        result = refresh.refresh_marts(warehouse, as_of, definition)
        snapshot = warehouse.snapshot()
        settlement_stats = snapshot.read(SETTLEMENTS).agg(
            F.count("*").alias("settlement_rows"),
            F.zeroifnull(F.sum("restaurant_reward_sum")).alias(
                "restaurant_reward_total"
            ),
        )
        ledger_stats = snapshot.read(LEDGER).agg(
            F.count("*").alias("ledger_rows"),
            F.zeroifnull(F.sum("courier_reward_sum")).alias("courier_reward_total"),
        )
        run_status = {
            "run_no": run_no,
            "is_committed": result.is_stored,
            "violating_rows": result.violating_rows,
        }
        return (
            run_status
            | settlement_stats.first().asDict()
            | ledger_stats.first().asDict()
        )

    return literal_rows(
        spark,
        [
            run_refresh(run_no, definition)
            for run_no, definition in enumerate(definitions, start=1)
        ],
        "run_no int, is_committed boolean, violating_rows bigint, settlement_rows bigint, ledger_rows bigint, "
        "restaurant_reward_total decimal(38,5), courier_reward_total decimal(38,5)",
    )


def warehouse_end_to_end(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Build all warehouse layers from feed pages and return the ledger, or an empty DataFrame if a load fails."""
    result = run_warehouse(
        Warehouse.over(spark, folder, [FEED_PAGES, *SALES_TABLES], root), as_of
    )
    return (
        result.ledger.rows
        if result.ledger
        else literal_rows(spark, [], LEDGER.schema).select(LEDGER_COLUMNS)
    )


def late_data_restatement(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Load the backlog, rebuild the ledger, and return the amount to pay or recover per changed courier-month."""
    warehouse = Warehouse.over(spark, folder, loads.DETAIL_TABLES, root)
    with warehouse.transaction() as tx:
        restatement.init_restatement_baseline(tx)
    loads.load_couriers(warehouse)
    loads.load_deliveries(warehouse)
    with warehouse.transaction() as tx:
        return restatement.restate(tx)


def refresh_ledger_incremental(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Store the ledger, load the backlog and recompute only the affected courier-months, flagged ``is_touched``."""
    warehouse = Warehouse.over(spark, folder, loads.DETAIL_TABLES, root)
    with warehouse.transaction() as tx:
        previous_refresh_no = get_last_refresh_no(tx)
        refresh_running_ledger(tx)
    loads.load_couriers(warehouse)
    loads.load_deliveries(warehouse)
    with warehouse.transaction() as tx:
        refresh_running_ledger(tx)
    is_touched = F.col("refresh_no") > previous_refresh_no
    return warehouse.read(RUNNING_LEDGER).select(
        *LEDGER_COLUMNS, is_touched.alias("is_touched")
    )


def export_payout_files(
    spark: SparkSession,
    folder: str,
    *,
    path: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Publish the monthly ledger as CSV files at ``path``, by default ``<root>/payout_files``, and read them back."""
    warehouse = Warehouse.over(spark, folder, [DELIVERIES, COURIERS], root)
    path = path or f"{warehouse.root}/payout_files"
    payout_files.export_payouts(
        monthly_ledger(warehouse.read(DELIVERIES), warehouse.read(COURIERS)), path
    )
    return payout_files.read_payouts(spark, path)
