"""Incremental courier and delivery loads. Each validates its batch, then commits its table and cursor atomically.

An invalid row fails the load without writing anything. The delivery load also stops at the first delivery whose
courier is missing from the dimension; that row and all later ones are deferred, unvalidated, to a later run.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waybill.plans.detail.cursors import (
    COURIER_LOAD,
    DELIVERY_LOAD,
    Workflow,
    filter_backlog,
    read_cursor,
    save_cursor,
)
from waybill.plans.detail.writes import insert_new_couriers, upsert_facts
from waybill.session import materialize, materialize_with_metrics
from waybill.sources.payloads import COURIER_RECORD, DELIVERY_RECORD, parse_log
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    WORKFLOW_SETTINGS,
)

log = logging.getLogger(__name__)

DETAIL_TABLES = (RAW_COURIERS, RAW_DELIVERIES, WORKFLOW_SETTINGS, COURIERS, DELIVERIES)

DONE = "done"
BLOCKED = "blocked"
FAILED = "failed"
SKIPPED = "skipped"

_WAS_BLOCKED_KEY = f"{DELIVERY_LOAD.key}.was_blocked"


@dataclass(frozen=True)
class LoadResult:
    """The outcome and metrics of one load run, including the offending row if it is ``BLOCKED`` or ``FAILED``."""

    workflow_key: str
    outcome: str
    cursor_before: int
    cursor_after: int
    rows_consumed: int = 0
    rows_inserted: int = 0
    blocking_id: int | None = None
    blocking_courier_id: str | None = None
    invalid_rows: int = 0
    first_invalid_id: int | None = None


def parse_courier_batch(rows: DataFrame) -> DataFrame:
    """Parse raw courier rows into typed fields and ``is_valid``, materialized for reuse across load steps."""
    return materialize(_parse_courier_rows(rows))


def _parse_courier_rows(rows: DataFrame) -> DataFrame:
    return parse_log(rows, COURIER_RECORD).drop("object_value", "problems")


def parse_delivery_batch(rows: DataFrame) -> DataFrame:
    """Parse raw delivery rows into typed fields and ``is_valid``, materialized for reuse across load steps."""
    return materialize(
        parse_log(rows, DELIVERY_RECORD).drop("object_value", "update_ts", "problems")
    )


def find_unknown_courier_first_ids(batch: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return the lowest log ``id`` for each courier in the batch that is missing from the dimension."""
    first_ids = (
        batch.filter(F.col("courier_id").isNotNull())
        .groupBy("courier_id")
        .agg(F.min("id").alias("id"))
    )
    return first_ids.join(couriers, "courier_id", "left_anti")


def find_blocking_row(batch: DataFrame, couriers: DataFrame) -> Row | None:
    """Return the ``id`` and ``courier_id`` of the first row whose courier is missing from the dimension, if any."""
    return find_unknown_courier_first_ids(batch, couriers).orderBy("id").first()


def load_couriers(warehouse: Warehouse, up_to: int | None = None) -> LoadResult:
    """Load the courier log from its cursor, at most up to the log id ``up_to``."""
    with warehouse.transaction() as tx:
        cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), COURIER_LOAD)
        parsed = _parse_courier_rows(
            filter_backlog(tx.read(RAW_COURIERS), cursor, up_to)
        )
        batch, metrics = materialize_with_metrics(parsed, *_batch_metrics())
        return _write_if_valid(
            tx, COURIER_LOAD, cursor, metrics, lambda: insert_new_couriers(tx, batch)
        )


def load_deliveries(warehouse: Warehouse, up_to: int | None = None) -> LoadResult:
    """Load the delivery log from its cursor, at most up to the log id ``up_to`` or the first unknown courier."""
    with warehouse.transaction() as tx:
        cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), DELIVERY_LOAD)
        batch, blocking_row = _parse_and_check_backlog(
            tx, filter_backlog(tx.read(RAW_DELIVERIES), cursor, up_to)
        )
        accepted = (
            batch.filter(F.col("id") < blocking_row.id) if blocking_row else batch
        )
        metrics = accepted.agg(*_batch_metrics()).first()
        result = _write_if_valid(
            tx,
            DELIVERY_LOAD,
            cursor,
            metrics,
            lambda: upsert_facts(tx, accepted).inserted,
        )
        if result.outcome != FAILED:
            tx.marks[_WAS_BLOCKED_KEY] = blocking_row is not None
    if blocking_row is None or result.outcome == FAILED:
        return result
    log.warning(
        "%s waits at row %s for courier %r",
        DELIVERY_LOAD.key,
        blocking_row.id,
        blocking_row.courier_id,
    )
    return replace(
        result,
        outcome=BLOCKED,
        blocking_id=blocking_row.id,
        blocking_courier_id=blocking_row.courier_id,
    )


def load_detail_store(warehouse: Warehouse) -> tuple[LoadResult, LoadResult]:
    """Load couriers, then deliveries unless the courier load failed. Each load commits in its own transaction."""
    courier_result = load_couriers(warehouse)
    if courier_result.outcome != FAILED:
        return courier_result, load_deliveries(warehouse)
    cursor = read_cursor(warehouse.read(WORKFLOW_SETTINGS), DELIVERY_LOAD)
    return courier_result, LoadResult(DELIVERY_LOAD.key, SKIPPED, cursor, cursor)


def _parse_and_check_backlog(
    tx: Transaction, rows: DataFrame
) -> tuple[DataFrame, Row | None]:
    """Parse the backlog and find its blocking row.

    A blocked load is retried on every scheduled run while its backlog grows. To keep retries cheap, only the first
    row is parsed after a blocked run, and the rest only if that row no longer blocks.
    """
    candidate_batches = [rows]
    if tx.marks.get(_WAS_BLOCKED_KEY):
        candidate_batches.insert(
            0, rows.filter(F.col("id") == rows.agg(F.min("id")).first()[0])
        )
    for raw_batch in candidate_batches:
        batch = parse_delivery_batch(raw_batch)
        if blocking_row := find_blocking_row(batch, tx.read(COURIERS)):
            break
    return batch, blocking_row


def _batch_metrics() -> list[Column]:
    invalid_id = F.when(~F.col("is_valid"), F.col("id"))
    return [F.count("*"), F.max("id"), F.count(invalid_id), F.min(invalid_id)]


def _write_if_valid(
    tx: Transaction,
    workflow: Workflow,
    cursor: int,
    metrics: Sequence[int],
    write_batch: Callable[[], int],
) -> LoadResult:
    """Call ``write_batch``, which returns the inserted row count, and advance the cursor, unless a row is invalid."""
    row_count, last_id, invalid_count, first_invalid_id = metrics
    base_result = LoadResult(workflow.key, DONE, cursor, cursor)
    if invalid_count:
        log.error(
            "%s failed: %s invalid rows, the first with id %s",
            workflow.key,
            invalid_count,
            first_invalid_id,
        )
        return replace(
            base_result,
            outcome=FAILED,
            invalid_rows=invalid_count,
            first_invalid_id=first_invalid_id,
        )
    if not row_count:
        return base_result
    inserted_count = write_batch()
    save_cursor(tx, workflow, last_id)
    return replace(
        base_result,
        cursor_after=last_id,
        rows_consumed=row_count,
        rows_inserted=inserted_count,
    )
