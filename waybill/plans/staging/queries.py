"""Entry points for staging jobs. Jobs that write tables use the warehouse at ``root``, or a new one by default."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waybill.plans.period import RELOAD_FIRST_DAY, RELOAD_LAST_DAY
from waybill.plans.staging import fetching, flat, landing
from waybill.plans.staging.landing import COURIER_FEED, DELIVERY_FEED
from waybill.sources.folders import read_table
from waybill.sources.payloads import (
    COURIER_RECORD,
    FLAT_DELIVERY_RECORD,
    RESTAURANT_RECORD,
)
from waybill.sources.warehouse import Warehouse
from waybill.tables import (
    FEED_PAGES,
    FLAT_COURIERS,
    FLAT_DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
)


def stage_couriers(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Append the records of all complete courier fetches to the raw courier log and return them."""
    warehouse = Warehouse.over(spark, folder, [FEED_PAGES, RAW_COURIERS], root)
    landing.stage_feed(warehouse, COURIER_FEED)
    return landing.read_ingested_records(warehouse.snapshot(), COURIER_FEED)


def stage_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Append the records of all complete lookback fetches to the raw delivery log and return them."""
    warehouse = Warehouse.over(spark, folder, [FEED_PAGES, RAW_DELIVERIES], root)
    landing.stage_feed(warehouse, DELIVERY_FEED)
    return landing.read_ingested_records(warehouse.snapshot(), DELIVERY_FEED)


def run_staging(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Stage both feeds, couriers first, and report raw log growth per scheduled run."""
    warehouse = Warehouse.over(
        spark, folder, [FEED_PAGES, RAW_COURIERS, RAW_DELIVERIES], root
    )
    landing.stage_feeds(warehouse)
    snapshot = warehouse.snapshot()
    return landing.build_staging_report(snapshot, COURIER_FEED).unionByName(
        landing.build_staging_report(snapshot, DELIVERY_FEED)
    )


def refresh_flat_couriers(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Rebuild the flat courier table from the latest complete fetch and return it."""
    warehouse = Warehouse.over(spark, folder, [FEED_PAGES], root)
    flat.refresh_couriers(warehouse)
    return warehouse.read(FLAT_COURIERS)


def reload_delivery_range(
    spark: SparkSession,
    folder: str,
    *,
    first_day: date = RELOAD_FIRST_DAY,
    last_day: date = RELOAD_LAST_DAY,
    root: str | None = None,
) -> DataFrame:
    """Overwrite an order date range in flat staging with the records of the range fetches and return the table."""
    warehouse = Warehouse.over(spark, folder, [FLAT_DELIVERIES], root)
    flat.reload_deliveries(
        warehouse, read_table(spark, folder, FEED_PAGES), first_day, last_day
    )
    return warehouse.read(FLAT_DELIVERIES)


def append_flat_deliveries(
    spark: SparkSession, folder: str, *, root: str | None = None
) -> DataFrame:
    """Append the records of the lookback fetches to flat staging as is, including duplicates, and return the table."""
    warehouse = Warehouse.over(spark, folder, [FLAT_DELIVERIES], root)
    flat.append_deliveries(
        warehouse, read_table(spark, folder, FEED_PAGES).filter(DELIVERY_FEED.responses)
    )
    return warehouse.read(FLAT_DELIVERIES)


def read_courier_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all complete courier fetches as typed rows."""
    return flat.read_feed(
        read_table(spark, folder, FEED_PAGES), "couriers", COURIER_RECORD
    )


def read_delivery_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all complete delivery fetches as typed rows. Fields that fail to parse are null."""
    return flat.read_feed(
        read_table(spark, folder, FEED_PAGES), "deliveries", FLAT_DELIVERY_RECORD
    ).drop("run_ts")


def read_restaurant_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of all complete restaurant fetches as typed rows."""
    return flat.read_feed(
        read_table(spark, folder, FEED_PAGES), "restaurants", RESTAURANT_RECORD
    )


def audit_feed_fetches(spark: SparkSession, folder: str) -> DataFrame:
    """Report each fetch's completion status and its failed, duplicate and missing pages."""
    return fetching.audit_fetches(read_table(spark, folder, FEED_PAGES))


def unread_feed_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offset ranges a resumed fetch would request. A null ``stop_offset`` means the end of the feed."""
    return fetching.find_unread_spans(read_table(spark, folder, FEED_PAGES))
