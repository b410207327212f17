"""Load cursors: the high-water mark of each workflow in its raw log, stored as JSON in the settings table."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.sources.folders import literal_rows
from waybill.sources.warehouse import Transaction
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    WORKFLOW_SETTINGS,
    Table,
)


@dataclass(frozen=True)
class Workflow:
    """A load from a raw ``log`` into a ``target`` table, whose settings are stored under ``key``."""

    key: str
    log: Table
    target: Table


# The workflow keys and the cursor setting name must match those in existing settings tables.
COURIER_LOAD = Workflow("courier_from_stg_to_dds_workflow", RAW_COURIERS, COURIERS)
DELIVERY_LOAD = Workflow("deliveries_raw_to_dds_workflow", RAW_DELIVERIES, DELIVERIES)
CURSOR_SETTING = "last_loaded_id"

INITIAL_CURSOR = -1


def _parse_json_object(text: str) -> dict:
    try:
        value = json.loads(text)
    except ValueError:
        return {}
    return value if isinstance(value, dict) else {}


def read_cursor(settings: DataFrame, workflow: Workflow) -> int:
    """Return the last log id the workflow consumed, or ``INITIAL_CURSOR`` if the setting is missing or invalid."""
    row = settings.filter(F.col("workflow_key") == workflow.key).first()
    cursor = (
        _parse_json_object(row.workflow_settings).get(CURSOR_SETTING) if row else None
    )
    return (
        cursor if type(cursor) is int and cursor.bit_length() < 64 else INITIAL_CURSOR
    )


def save_cursor(tx: Transaction, workflow: Workflow, cursor: int) -> None:
    """Upsert the workflow's cursor, preserving its other settings, its row id and all other workflows."""
    # Safe to collect: the table has one row per workflow, regardless of data volume.
    rows_by_key = {
        row.workflow_key: row.asDict() for row in tx.read(WORKFLOW_SETTINGS).collect()
    }
    next_id = max((row["id"] for row in rows_by_key.values()), default=0) + 1
    row = rows_by_key.setdefault(
        workflow.key,
        {"id": next_id, "workflow_key": workflow.key, "workflow_settings": "{}"},
    )
    settings = _parse_json_object(row["workflow_settings"]) | {CURSOR_SETTING: cursor}
    row["workflow_settings"] = json.dumps(settings, sort_keys=True, ensure_ascii=False)
    tx.replace(
        WORKFLOW_SETTINGS,
        literal_rows(tx.spark, list(rows_by_key.values()), WORKFLOW_SETTINGS.schema),
    )


def filter_backlog(
    raw_log: DataFrame, cursor: int, up_to: int | None = None
) -> DataFrame:
    """Return the log rows after the cursor. Literal bounds let Parquet predicate pushdown skip loaded rows."""
    backlog = raw_log.filter(F.col("id") > cursor)
    return backlog if up_to is None else backlog.filter(F.col("id") <= up_to)


def describe_backlog(
    raw_log: DataFrame, settings: DataFrame, workflow: Workflow
) -> DataFrame:
    """Summarize the workflow's backlog in one row: row count, size in bytes, oldest timestamp and highest id."""
    cursor = read_cursor(settings, workflow)
    last_loaded_id = F.lit(cursor).cast("bigint")
    return filter_backlog(raw_log, cursor).agg(
        F.lit(workflow.key).alias("workflow_key"),
        last_loaded_id.alias("last_loaded_id"),
        F.count("*").alias("backlog_rows"),
        F.zeroifnull(F.sum(F.octet_length("object_value"))).alias("backlog_bytes"),
        F.min("update_ts").alias("oldest_update_ts"),
        F.coalesce(F.max("id"), last_loaded_id).alias("high_water_id"),
    )
