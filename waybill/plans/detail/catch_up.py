"""Backfill a backlog in a single pass over the logs, with the same result as a series of scheduled loads.

Load cursors only move forward, so each run's outcome is determined by a few log ids: its high watermark, the first
invalid row, and the first delivery of the couriers that arrive in each later run. These are aggregated once. Every
result collected to the driver has at most one or two rows per run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.search import search_sorted
from waybill.plans.detail import loads
from waybill.plans.detail.cursors import (
    COURIER_LOAD,
    DELIVERY_LOAD,
    filter_backlog,
    read_cursor,
    save_cursor,
)
from waybill.plans.detail.writes import (
    find_new_deliveries,
    insert_new_couriers,
    upsert_facts,
)
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    WORKFLOW_SETTINGS,
)

_ID_LOWER_BOUND = -(2**63)
_ID_UPPER_BOUND = 2**63


@dataclass(frozen=True)
class RunReport:
    """The result of the delivery load for one scheduled run."""

    run_ts: datetime
    outcome: str
    blocking_id: int | None
    cursor_after: int
    rows_waiting: int
    fact_rows: int


@dataclass(frozen=True)
class _PrefixStats:
    """The row count and maximum id of the rows at or below a given id."""

    rows: int = 0
    last_id: int = _ID_LOWER_BOUND


def backfill_runs(
    warehouse: Warehouse, run_times: Sequence[datetime]
) -> list[RunReport]:
    """Backfill the detail store as if the courier and delivery loads had run at each of the given times.

    A run reads each log up to the highest id ingested before its run time. Its delivery load runs even if its courier
    load fails.
    """
    run_times = sorted(run_times)
    with warehouse.transaction() as tx:
        existing_couriers_df = tx.read(COURIERS)
        courier_arrivals_df = _backfill_couriers(tx, run_times)

        cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), DELIVERY_LOAD)
        batch_df = loads.parse_delivery_batch(
            filter_backlog(tx.read(RAW_DELIVERIES), cursor)
        )
        watermarks = _compute_high_watermarks(tx.read(RAW_DELIVERIES), run_times)
        blocking_ids = _find_blocking_ids(
            batch_df, existing_couriers_df, courier_arrivals_df, len(run_times)
        )
        reports = _build_run_reports(
            batch_df, tx.read(DELIVERIES), cursor, run_times, watermarks, blocking_ids
        )

        if reports and reports[-1].cursor_after > cursor:
            upsert_facts(tx, batch_df.filter(F.col("id") <= reports[-1].cursor_after))
            save_cursor(tx, DELIVERY_LOAD, reports[-1].cursor_after)
    return reports


def _compute_high_watermarks(
    log_df: DataFrame, run_times: Sequence[datetime]
) -> list[int]:
    """Return the highest log id ingested before each run."""
    first_visible_run = search_sorted(F.col("update_ts"), run_times, "timestamp_ntz")
    max_id_by_run = dict(log_df.groupBy(first_visible_run).agg(F.max("id")).collect())
    return list(
        accumulate(
            (max_id_by_run.get(run, _ID_LOWER_BOUND) for run in range(len(run_times))),
            max,
        )
    )


def _find_first_invalid_id(batch_df: DataFrame) -> int:
    first_invalid_id = batch_df.filter("NOT is_valid").agg(F.min("id")).first()[0]
    return _ID_UPPER_BOUND if first_invalid_id is None else first_invalid_id


def _bucket_index(log_id: Column, upper_bounds: Sequence[int]) -> Column:
    """Return the index of the first of the ascending ``upper_bounds`` that is at least ``log_id``."""
    return search_sorted(log_id - 1, upper_bounds)


def _backfill_couriers(tx: Transaction, run_times: Sequence[datetime]) -> DataFrame:
    """Load the couriers of all successful runs, and return the index of each courier's first run as ``known_from``."""
    cursor = read_cursor(tx.read(WORKFLOW_SETTINGS), COURIER_LOAD)
    batch_df = loads.parse_courier_batch(filter_backlog(tx.read(RAW_COURIERS), cursor))
    first_invalid_id = _find_first_invalid_id(batch_df)
    successful_watermarks = [
        watermark
        for watermark in _compute_high_watermarks(tx.read(RAW_COURIERS), run_times)
        if watermark < first_invalid_id
    ]
    last_id = max([cursor, *successful_watermarks])
    loaded_df = batch_df.filter(F.col("id") <= last_id)
    if last_id > cursor:
        insert_new_couriers(tx, loaded_df)
        save_cursor(tx, COURIER_LOAD, last_id)
    first_ids_df = loaded_df.groupBy("courier_id").agg(F.min("id").alias("id"))
    return first_ids_df.select(
        "courier_id",
        _bucket_index(F.col("id"), successful_watermarks).alias("known_from"),
    )


def _find_blocking_ids(
    batch_df: DataFrame,
    existing_couriers_df: DataFrame,
    courier_arrivals_df: DataFrame,
    num_runs: int,
) -> list[int]:
    """For each run, return the first delivery log id whose courier is not yet loaded, even if beyond the run's watermark."""
    unknown_couriers_df = loads.find_unknown_courier_first_ids(
        batch_df, existing_couriers_df
    ).join(courier_arrivals_df, "courier_id", "left")
    first_id_by_arrival_run = dict(
        unknown_couriers_df.groupBy(F.coalesce("known_from", F.lit(num_runs)))
        .agg(F.min("id"))
        .collect()
    )
    reversed_blocking_ids = accumulate(
        (
            first_id_by_arrival_run.get(run + 1, _ID_UPPER_BOUND)
            for run in reversed(range(num_runs))
        ),
        min,
    )
    return list(reversed_blocking_ids)[::-1]


def _compute_prefix_stats(
    df: DataFrame, id_column: str, upper_bounds: Sequence[int]
) -> dict[int, _PrefixStats]:
    """Return the row count and maximum id of the rows at or below each upper bound."""
    upper_bounds = sorted({_ID_LOWER_BOUND, *upper_bounds})
    bucket_rows = (
        df.groupBy(_bucket_index(F.col(id_column), upper_bounds))
        .agg(F.count("*"), F.max(id_column))
        .collect()
    )
    stats_by_bucket = {
        bucket: _PrefixStats(count, last_id) for bucket, count, last_id in bucket_rows
    }
    cumulative_stats = accumulate(
        (
            stats_by_bucket.get(bucket, _PrefixStats())
            for bucket in range(len(upper_bounds))
        ),
        lambda acc, stats: _PrefixStats(
            acc.rows + stats.rows, max(acc.last_id, stats.last_id)
        ),
    )
    return dict(zip(upper_bounds, cumulative_stats, strict=True))


def _build_run_reports(
    batch_df: DataFrame,
    facts_df: DataFrame,
    cursor: int,
    run_times: Sequence[datetime],
    watermarks: Sequence[int],
    blocking_ids: Sequence[int],
) -> list[RunReport]:
    load_limits = [
        min(watermark, blocking_id - 1)
        for watermark, blocking_id in zip(watermarks, blocking_ids, strict=True)
    ]
    first_invalid_id = _find_first_invalid_id(batch_df)
    log_stats = _compute_prefix_stats(batch_df, "id", [*load_limits, *watermarks])
    new_fact_stats = _compute_prefix_stats(
        find_new_deliveries(batch_df.filter("is_valid"), facts_df),
        "log_id",
        load_limits,
    )
    existing_fact_count = facts_df.count()

    reports = []
    loaded_up_to_id = _ID_LOWER_BOUND
    for run_ts, watermark, blocking_id, load_limit in zip(
        run_times, watermarks, blocking_ids, load_limits, strict=True
    ):
        if first_invalid_id <= load_limit:
            outcome = loads.FAILED
        else:
            outcome = loads.BLOCKED if blocking_id <= watermark else loads.DONE
            loaded_up_to_id = load_limit
        reports.append(
            RunReport(
                run_ts,
                outcome,
                blocking_id=blocking_id if outcome == loads.BLOCKED else None,
                cursor_after=max(cursor, log_stats[loaded_up_to_id].last_id),
                rows_waiting=log_stats[watermark].rows
                - log_stats[loaded_up_to_id].rows,
                fact_rows=existing_fact_count + new_fact_stats[loaded_up_to_id].rows,
            )
        )
    return reports
