"""Streaming query entry points. Each processes the rows available in ``folder``, stops, and returns its output table.

Output tables and checkpoints are stored in the warehouse at ``root``, which defaults to a new warehouse. Calling a
function again with the same ``root`` processes only the rows added since the last run. ``folder`` can also be a
snapshot of another warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from waybill.operators.joins import join_lookup
from waybill.plans.marts.running_ledger import RUNNING_LEDGER
from waybill.plans.period import AS_OF
from waybill.plans.staging.landing import DELIVERY_FEED, read_ingested_records
from waybill.sources.warehouse import Warehouse
from waybill.streaming import deliveries, loads, marts, monitors
from waybill.streaming.arrivals import stream_new_rows
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    DELIVERY_COLUMNS,
    FEED_PAGES,
    LEDGER_COLUMNS,
    ORDERS,
    RAW_COURIERS,
    RAW_DELIVERIES,
    RESTAURANTS,
    SALE_LINES,
    SETTLEMENTS,
    TIMESTAMPS,
    WORKFLOW_SETTINGS,
)


def _stream_raw_logs(warehouse: Warehouse, folder: str) -> tuple[DataFrame, DataFrame]:
    return stream_new_rows(warehouse, folder, RAW_COURIERS), stream_new_rows(
        warehouse, folder, RAW_DELIVERIES
    )


def stream_stage_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Ingest a stream of feed responses into the raw delivery log and return the ingested records."""
    warehouse = Warehouse(spark, root)
    loads.start_feed_stream(
        warehouse,
        DELIVERY_FEED,
        stream_new_rows(warehouse, folder, FEED_PAGES),
        every=None,
    ).awaitTermination()
    return read_ingested_records(warehouse.snapshot(), DELIVERY_FEED).drop("id")


def stream_loads(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Stream both raw logs into the courier dimension and delivery fact table, and return the facts with courier names."""
    warehouse = Warehouse.over(
        spark, folder, [WORKFLOW_SETTINGS, COURIERS, DELIVERIES], root
    )
    loads.start_log_load_stream(
        warehouse, *_stream_raw_logs(warehouse, folder), every=None
    ).awaitTermination()
    courier_names_df = warehouse.read(COURIERS).select("courier_id", "courier_name")
    return join_lookup(
        warehouse.read(DELIVERIES), courier_names_df, ["courier_id"]
    ).select(*DELIVERY_COLUMNS, "courier_name")


def stream_fact_upsert(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return the latest valid version of each delivery in the raw stream, with its occurrence count."""
    warehouse = Warehouse(spark, root)
    deliveries.start_latest_deliveries_stream(
        warehouse, stream_new_rows(warehouse, folder, RAW_DELIVERIES), every=None
    ).awaitTermination()
    return warehouse.read(deliveries.LATEST_DELIVERIES)


def stream_delivery_changes(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return the change feed for the raw delivery stream: inserts and corrections, excluding refetched duplicates."""
    warehouse = Warehouse(spark, root)
    deliveries.start_delivery_changes_stream(
        warehouse, stream_new_rows(warehouse, folder, RAW_DELIVERIES), every=None
    ).awaitTermination()
    return warehouse.read(deliveries.DELIVERY_CHANGES)


def stream_courier_wait(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """For each streamed delivery with a new courier, return the courier's first ingestion time and the wait time."""
    warehouse = Warehouse.over(spark, folder, [COURIERS], root)
    deliveries.start_courier_wait_times_stream(
        warehouse, *_stream_raw_logs(warehouse, folder), every=None
    ).awaitTermination()
    return warehouse.read(deliveries.COURIER_WAIT_TIMES)


def stream_courier_ledger(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Build the provisional monthly ledger from existing facts and a stream of new deliveries and corrections."""
    warehouse = Warehouse.over(spark, folder, [COURIERS, DELIVERIES], root)
    marts.start_ledger_stream(
        warehouse, stream_new_rows(warehouse, folder, RAW_DELIVERIES), every=None
    ).awaitTermination()
    return warehouse.read(RUNNING_LEDGER).select(LEDGER_COLUMNS)


def stream_settlement_report(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    root: str | None = None,
) -> DataFrame:
    """Build the daily settlement report incrementally from a stream of sale lines."""
    warehouse = Warehouse.over(spark, folder, [ORDERS, RESTAURANTS, TIMESTAMPS], root)
    marts.start_settlements_stream(
        warehouse, stream_new_rows(warehouse, folder, SALE_LINES), as_of, every=None
    ).awaitTermination()
    return warehouse.read(SETTLEMENTS)


def stream_intake_windows(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return volume and data quality metrics for the raw delivery stream per 15-minute window."""
    warehouse = Warehouse(spark, root)
    monitors.start_ingestion_metrics_stream(
        warehouse, stream_new_rows(warehouse, folder, RAW_DELIVERIES), every=None
    ).awaitTermination()
    return warehouse.read(monitors.INGESTION_METRICS)


def stream_low_rating_alerts(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Return alerts for couriers whose average rating over a one-week sliding window falls in the lowest pay tier."""
    warehouse = Warehouse(spark, root)
    monitors.start_rating_alerts_stream(
        warehouse, stream_new_rows(warehouse, folder, DELIVERIES), every=None
    ).awaitTermination()
    return warehouse.read(monitors.RATING_ALERTS)
