"""Detail-store job entry points. Jobs that write tables use the warehouse at ``root``, or a new one by default."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.joins import join_batch
from waybill.plans.detail import catch_up, loads, quarantine, writes
from waybill.plans.detail.cursors import (
    COURIER_LOAD,
    DELIVERY_LOAD,
    Workflow,
    filter_backlog,
    describe_backlog,
    read_cursor,
)
from waybill.plans.detail.loads import DETAIL_TABLES, LoadResult
from waybill.plans.period import DAILY_RUNS
from waybill.sources import payloads
from waybill.sources.folders import literal_rows, read_table
from waybill.sources.warehouse import Warehouse
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    DELIVERY_COLUMNS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    WORKFLOW_SETTINGS,
)


def _summarize_load(
    warehouse: Warehouse, workflow: Workflow, result: LoadResult
) -> dict[str, object]:
    """Return a load's result as a dict, with the cursor and target row count read back from the warehouse."""
    snapshot = warehouse.snapshot()
    return asdict(result) | {
        "target_table": workflow.target.name,
        "is_committed": result.outcome in (loads.DONE, loads.BLOCKED),
        "cursor_after": read_cursor(snapshot.read(WORKFLOW_SETTINGS), workflow),
        "table_rows": snapshot.read(workflow.target).count(),
    }


def parse_couriers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw courier log and return its valid rows, without deduplicating."""
    return payloads.parse_valid_couriers(read_table(spark, folder, RAW_COURIERS))


def parse_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw delivery log and return its valid rows, without deduplicating."""
    return payloads.parse_valid_deliveries(read_table(spark, folder, RAW_DELIVERIES))


def apply_amount_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Default missing amounts to 0 and return the valid log rows, flagging which amounts were defaulted."""
    defaulted = payloads.parse_deliveries_with_default_amounts(
        read_table(spark, folder, RAW_DELIVERIES)
    )
    return defaulted.select(
        "id", "delivery_id", "order_sum", "tip_sum", "sum_defaulted", "tip_defaulted"
    )


def backlog_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and age of the courier and delivery backlogs."""
    settings = read_table(spark, folder, WORKFLOW_SETTINGS)
    courier_status, delivery_status = (
        describe_backlog(read_table(spark, folder, workflow.log), settings, workflow)
        for workflow in (COURIER_LOAD, DELIVERY_LOAD)
    )
    return courier_status.unionByName(delivery_status)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key of every stored or staged delivery. New ones get sequential keys in arrival order."""
    return writes.assign_surrogate_ids(
        parse_deliveries(spark, folder), read_table(spark, folder, DELIVERIES)
    )


def load_couriers(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Insert new couriers from the backlog, each with its earliest logged name, and return the dimension."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)
    loads.load_couriers(warehouse)
    return warehouse.read(COURIERS)


def load_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Load couriers, then upsert deliveries up to the first unknown courier, and return the fact table."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)
    loads.load_couriers(warehouse)
    loads.load_deliveries(warehouse)
    return warehouse.read(DELIVERIES)


def run_detail_store(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Run the detail-store job and return the outcome, cursor and row counts of each of its two loads."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)
    rows = []
    for workflow, result in zip(
        (COURIER_LOAD, DELIVERY_LOAD), loads.load_detail_store(warehouse), strict=True
    ):
        row = _summarize_load(warehouse, workflow, result)
        rows.append(
            row
            | {
                "rows_waiting": filter_backlog(
                    warehouse.read(workflow.log), row["cursor_after"]
                ).count()
            }
        )
    return literal_rows(
        spark,
        rows,
        "workflow_key string, outcome string, cursor_before bigint, cursor_after bigint, rows_consumed bigint, "
        "rows_waiting bigint, blocking_id bigint, rows_inserted bigint, table_rows bigint",
    )


def resume_blocked_load(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Report three delivery load runs: one blocked by a missing courier, a retry, and one after loading couriers."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)

    def run_delivery_load(run_no: int) -> dict[str, object]:
        row = _summarize_load(
            warehouse, DELIVERY_LOAD, loads.load_deliveries(warehouse)
        )
        total = (
            warehouse.read(DELIVERIES).agg(F.zeroifnull(F.sum("order_sum"))).first()[0]
        )
        return row | {
            "run_no": run_no,
            "fact_rows": row["table_rows"],
            "orders_total_sum": total,
        }

    runs_before_courier_load = [run_delivery_load(1), run_delivery_load(2)]
    loads.load_couriers(warehouse)
    return literal_rows(
        spark,
        [*runs_before_courier_load, run_delivery_load(3)],
        "run_no int, outcome string, blocking_id bigint, blocking_courier_id string, rows_consumed bigint, "
        "cursor_after bigint, fact_rows bigint, orders_total_sum decimal(38,5)",
    )


def load_all_or_nothing(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Replay both logs from the start, and report whether each load committed or which row failed validation."""
    warehouse = Warehouse.over(
        spark, folder, [RAW_COURIERS, RAW_DELIVERIES, COURIERS, DELIVERIES], root
    )
    courier_summary = _summarize_load(
        warehouse, COURIER_LOAD, loads.load_couriers(warehouse)
    )
    delivery_summary = _summarize_load(
        warehouse, DELIVERY_LOAD, loads.load_deliveries(warehouse)
    )
    return literal_rows(
        spark,
        [courier_summary, delivery_summary],
        "target_table string, is_committed boolean, invalid_rows bigint, first_invalid_id bigint, "
        "cursor_after bigint, table_rows bigint",
    )


def load_deliveries_quarantine(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Load the backlog, quarantining or deferring unloadable rows, and return the facts with their ``change_kind``."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)
    loads.load_couriers(warehouse)
    changes = quarantine.load_deliveries_with_quarantine(warehouse)
    facts = warehouse.read(DELIVERIES).select(DELIVERY_COLUMNS)
    return join_batch(facts, changes.rows, ["delivery_id"], "left").fillna(
        {"change_kind": "unchanged"}
    )


def retry_parked_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Load deliveries, then their late-arriving couriers, and return the changes from retrying the pending rows."""
    warehouse = Warehouse.over(spark, folder, DETAIL_TABLES, root)
    quarantine.load_deliveries_with_quarantine(warehouse)
    loads.load_couriers(warehouse)
    return quarantine.load_deliveries_with_quarantine(warehouse).rows


def catch_up_daily_loads(
    spark: SparkSession,
    folder: str,
    *,
    run_times: Sequence[datetime] = DAILY_RUNS,
    root: str | None = None,
) -> DataFrame:
    """Backfill the backlog as a series of daily runs, and report the delivery load's progress after each run."""
    reports = catch_up.backfill_runs(
        Warehouse.over(spark, folder, DETAIL_TABLES, root), run_times
    )
    return literal_rows(
        spark,
        [asdict(report) for report in reports],
        "run_ts timestamp_ntz, outcome string, blocking_id bigint, cursor_after bigint, rows_waiting bigint, "
        "fact_rows bigint",
    )
