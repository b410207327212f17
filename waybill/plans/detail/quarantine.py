"""A non-blocking delivery load: invalid rows are quarantined, and rows with unknown couriers are kept for retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import join_lookup
from waybill.plans.detail.cursors import (
    DELIVERY_LOAD,
    filter_backlog,
    read_cursor,
    save_cursor,
)
from waybill.plans.detail.loads import find_unknown_courier_first_ids
from waybill.plans.detail.writes import FactChanges, upsert_facts
from waybill.session import materialize, materialize_with_metrics
from waybill.sources.payloads import DELIVERY_RECORD, parse_log, parse_valid_deliveries
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import (
    COURIERS,
    DELIVERY_TYPES,
    RAW_DELIVERIES,
    RAW_LOG_TYPES,
    WORKFLOW_SETTINGS,
    Table,
)

QUARANTINE = Table("quarantined_deliveries", {**RAW_LOG_TYPES, "reason": "string"})

# A pending row is superseded once a later version of its delivery is stored; a retry must not overwrite that version.
PENDING_DELIVERIES = Table(
    "parked_deliveries", {"id": "bigint", **DELIVERY_TYPES, "is_superseded": "boolean"}
)

# Watermark: the log id up to which is_superseded reflects the stored versions.
_SUPERSEDED_WATERMARK_KEY = f"{PENDING_DELIVERIES.name}.marked_up_to"


def _format_reason(problems: Column) -> Column:
    return F.array_join(
        F.transform(
            problems, lambda error: F.concat_ws(": ", error.field_name, error.problem)
        ),
        "; ",
    )


def quarantine_invalid(
    tx: Transaction, rows: DataFrame, quarantine_table: Table = QUARANTINE
) -> DataFrame:
    """Append the invalid raw deliveries to a quarantine table with payload and reason; return the valid ones."""
    is_invalid = ~F.col("is_valid")
    error_columns = {
        "object_value": F.when(is_invalid, F.col("object_value")),
        "reason": F.when(is_invalid, _format_reason(F.col("problems"))),
    }
    validated = (
        parse_log(rows, DELIVERY_RECORD).withColumns(error_columns).drop("problems")
    )
    parsed, (invalid_count,) = materialize_with_metrics(
        validated, F.count_if(is_invalid)
    )
    if invalid_count:
        tx.append(quarantine_table, parsed.filter(is_invalid).hint("rebalance"))
    return parsed.filter("is_valid").select("id", *DELIVERY_TYPES)


def load_deliveries_with_quarantine(warehouse: Warehouse) -> FactChanges:
    """Consume the whole backlog and retry the pending rows from earlier runs. All outputs commit atomically."""
    with warehouse.transaction() as tx:
        cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), DELIVERY_LOAD)
        batch = filter_backlog(tx.read(RAW_DELIVERIES), cursor)
        last_id = batch.agg(F.coalesce(F.max("id"), F.lit(cursor))).first()[0]
        incoming = quarantine_invalid(tx, batch).withColumn(
            "is_superseded", F.lit(False)
        )
        candidates = incoming.unionByName(_read_pending_rows(tx, cursor))

        unknown_couriers = materialize(
            find_unknown_courier_first_ids(candidates, tx.read(COURIERS))
        )
        flagged = join_lookup(
            candidates,
            unknown_couriers.select("courier_id", F.lit(True).alias("must_wait")),
            ["courier_id"],
        )
        matched = flagged.filter(F.col("must_wait").isNull())
        changes = upsert_facts(tx, matched.filter("NOT is_superseded"))

        if last_id != tx.marks.get(_SUPERSEDED_WATERMARK_KEY) or not matched.isEmpty():
            tx.replace(
                PENDING_DELIVERIES,
                _mark_superseded(
                    materialize(flagged.filter("must_wait")), changes.rows
                ),
            )
            tx.marks[_SUPERSEDED_WATERMARK_KEY] = last_id
        if last_id > cursor:
            save_cursor(tx, DELIVERY_LOAD, last_id)
    return changes


def _read_pending_rows(tx: Transaction, cursor: int) -> DataFrame:
    """Read the pending rows, flagging those superseded by versions that standard loads stored since the last run."""
    watermark = tx.marks.get(_SUPERSEDED_WATERMARK_KEY, cursor)
    if watermark >= cursor:
        return tx.read(PENDING_DELIVERIES)
    loaded_since_watermark = parse_valid_deliveries(
        filter_backlog(tx.read(RAW_DELIVERIES), watermark, up_to=cursor)
    )
    stored_versions = materialize(
        loaded_since_watermark.groupBy("delivery_id").agg(F.max("id").alias("log_id"))
    )
    return materialize(_mark_superseded(tx.read(PENDING_DELIVERIES), stored_versions))


def _mark_superseded(pending: DataFrame, stored_versions: DataFrame) -> DataFrame:
    """Flag the pending rows that are older than their delivery's ``log_id`` in ``stored_versions``."""
    has_newer_version = (F.col("log_id") > F.col("id")).eqNullSafe(True)
    joined = join_lookup(
        pending, stored_versions.select("delivery_id", "log_id"), ["delivery_id"]
    )
    return joined.withColumn(
        "is_superseded", F.col("is_superseded") | has_newer_version
    ).select(PENDING_DELIVERIES.columns)
