"""Streaming jobs for staging and for the courier and delivery loads."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.plans.detail.cursors import (
    COURIER_LOAD,
    DELIVERY_LOAD,
    Workflow,
    filter_backlog,
    read_cursor,
    save_cursor,
)
from waybill.plans.detail.loads import (
    find_blocking_row,
    parse_courier_batch,
    parse_delivery_batch,
)
from waybill.plans.detail.writes import insert_new_couriers, upsert_facts
from waybill.plans.staging.landing import Feed, ingest_pages
from waybill.session import materialize, measure_size
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL, start_stream
from waybill.tables import (
    COURIERS,
    DELIVERY_TYPES,
    FLAT_COURIERS,
    RAW_LOG_TYPES,
    WORKFLOW_SETTINGS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _StreamingLoad:
    """Configuration for a streaming load. The ``waiting`` table buffers consumed rows that cannot be loaded yet."""

    workflow: Workflow
    waiting: Table
    parse: Callable[[DataFrame], DataFrame]
    store: Callable[[Transaction, DataFrame], object]
    needs_couriers: bool


_STREAMING_LOADS = (
    _StreamingLoad(
        COURIER_LOAD,
        Table(
            "waiting_couriers",
            {
                "id": "bigint",
                "update_ts": "timestamp_ntz",
                **FLAT_COURIERS.types,
                "is_valid": "boolean",
            },
        ),
        parse_courier_batch,
        insert_new_couriers,
        needs_couriers=False,
    ),
    _StreamingLoad(
        DELIVERY_LOAD,
        Table(
            "waiting_deliveries",
            {"id": "bigint", **DELIVERY_TYPES, "is_valid": "boolean"},
        ),
        parse_delivery_batch,
        upsert_facts,
        needs_couriers=True,
    ),
)


def start_feed_stream(
    warehouse: Warehouse,
    feed: Feed,
    responses: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Ingest a feed's records from responses that arrive in page order. Each fetch is ingested once it is complete."""
    name = f"land_{feed.raw_log.name}"
    feed_responses = responses.filter(feed.responses)
    return start_stream(
        feed_responses,
        warehouse,
        name,
        lambda tx, batch: ingest_pages(tx, feed, batch),
        every,
    )


def start_log_load_stream(
    warehouse: Warehouse,
    courier_log: DataFrame,
    delivery_log: DataFrame,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Incrementally load both raw logs in id order, couriers first.

    Each load blocks on an invalid row, and the delivery load also blocks on an unknown courier. The logs are unioned
    into one stream, so a batch containing only couriers still retries buffered deliveries. Advancing a cursor past an
    invalid row unblocks that load on the next batch. Late rows, whose ids the cursor has already passed, are not
    loaded; they are logged and written to the table returned by ``get_late_rows_table``.
    """
    with warehouse.transaction() as tx:
        for load in _STREAMING_LOADS:
            tx.marks.setdefault(
                _start_cursor_key(load.workflow),
                read_cursor(tx.read(WORKFLOW_SETTINGS), load.workflow),
            )
    couriers, deliveries = (
        filter_backlog(raw_log, tx.marks[_start_cursor_key(workflow)]).withColumn(
            "workflow_key", F.lit(workflow.key)
        )
        for workflow, raw_log in (
            (COURIER_LOAD, courier_log),
            (DELIVERY_LOAD, delivery_log),
        )
    )

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        for load in _STREAMING_LOADS:
            _load_pending_rows(
                tx,
                load,
                batch.filter(F.col("workflow_key") == load.workflow.key).drop(
                    "workflow_key"
                ),
            )

    return start_stream(
        couriers.unionByName(deliveries), warehouse, "loads", apply_batch, every
    )


def get_blocking_row_id(snapshot: Snapshot, workflow: Workflow) -> int | None:
    """Return the id of the log row blocking a streaming load, or None if the load is not blocked."""
    return snapshot.marks.get(_blocking_row_key(workflow))


def get_late_rows_table(workflow: Workflow) -> Table:
    """Return the table of log rows that arrived after the load's cursor had advanced past their ids."""
    return Table(f"{workflow.log.name}_passed", RAW_LOG_TYPES)


def _start_cursor_key(workflow: Workflow) -> str:
    return f"{workflow.key}.streamed_after"


def _blocking_row_key(workflow: Workflow) -> str:
    return f"{workflow.key}.halted_at"


def _load_pending_rows(tx: Transaction, load: _StreamingLoad, batch: DataFrame) -> None:
    cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), load.workflow)
    if cursor > tx.marks[_start_cursor_key(load.workflow)]:
        _report_late_rows(
            tx, load.workflow, materialize(batch.filter(F.col("id") <= cursor))
        )
    incoming = load.parse(filter_backlog(batch, cursor))
    pending = incoming.unionByName(filter_backlog(tx.read(load.waiting), cursor))
    blocking_id = _find_blocking_row_id(tx, load, pending)

    loadable = (
        pending if blocking_id is None else pending.filter(F.col("id") < blocking_id)
    )
    last_id = loadable.agg(F.max("id")).first()[0]
    if last_id is not None:
        load.store(tx, loadable)
        save_cursor(tx, load.workflow, last_id)

    if blocking_id is None:
        tx.clear(load.waiting)
        tx.marks.pop(_blocking_row_key(load.workflow), None)
    elif blocking_id != get_blocking_row_id(tx, load.workflow):
        tx.replace(
            load.waiting, pending.filter(F.col("id") >= blocking_id).hint("rebalance")
        )
        tx.marks[_blocking_row_key(load.workflow)] = blocking_id
    elif measure_size(incoming).rows:
        tx.append(
            load.waiting, incoming.filter(F.col("id") >= blocking_id).hint("rebalance")
        )


def _report_late_rows(
    tx: Transaction, workflow: Workflow, late_rows: DataFrame
) -> None:
    if count := measure_size(late_rows).rows:
        log.error(
            "%s: %s rows arrived behind the cursor; see %s",
            workflow.key,
            count,
            get_late_rows_table(workflow).name,
        )
        tx.append(get_late_rows_table(workflow), late_rows.hint("rebalance"))


def _find_blocking_row_id(
    tx: Transaction, load: _StreamingLoad, pending: DataFrame
) -> int | None:
    reasons_by_id = {}
    if load.needs_couriers and (
        blocking_row := find_blocking_row(pending, tx.read(COURIERS))
    ):
        reasons_by_id[blocking_row.id] = (
            f"courier {blocking_row.courier_id!r} is unknown"
        )
    if (
        invalid_id := pending.filter("NOT is_valid").agg(F.min("id")).first()[0]
    ) is not None:
        reasons_by_id[invalid_id] = "it is invalid"
    if not reasons_by_id:
        return None
    log.warning(
        "%s halts at row %s: %s",
        load.workflow.key,
        min(reasons_by_id),
        reasons_by_id[min(reasons_by_id)],
    )
    return min(reasons_by_id)
