"""Flat staging: the feeds as typed tables without constraints, loaded by full refresh, date range reload or append."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import instant, is_in_date_range
from waybill.operators.merge import replace_where
from waybill.operators.records import RecordSchema, parse_records
from waybill.sources.pages import select_complete_pages, explode_page_records
from waybill.sources.payloads import COURIER_RECORD, FLAT_DELIVERY_RECORD
from waybill.sources.warehouse import Warehouse
from waybill.tables import FEED_PAGES, FLAT_COURIERS, FLAT_DELIVERIES

log = logging.getLogger(__name__)


def _parse_page_records(
    responses: DataFrame, pages: DataFrame, schema: RecordSchema
) -> DataFrame:
    records = parse_records(
        explode_page_records(
            responses, pages.select("page_id", "run_ts", "record_count")
        ),
        schema,
    )
    return records.select("page_id", "record_no", "run_ts", *schema.columns)


def read_feed(responses: DataFrame, feed_name: str, schema: RecordSchema) -> DataFrame:
    """Parse the records of a feed's complete fetches into typed rows. Invalid fields become null; no row is dropped."""
    responses = responses.filter(F.col("feed_name") == feed_name)
    return _parse_page_records(responses, select_complete_pages(responses), schema)


def refresh_couriers(warehouse: Warehouse) -> bool:
    """Overwrite ``flat_couriers`` with the most recently completed fetches. Returns whether there were any."""
    with warehouse.transaction() as tx:
        responses = tx.read(FEED_PAGES).filter(F.col("feed_name") == "couriers")
        pages = select_complete_pages(responses)
        latest_run_ts = pages.agg(F.max("end_run_ts")).first()[0]
        if latest_run_ts is None:
            log.warning("No courier fetch is complete; flat_couriers stays as it is")
            return False
        latest_pages = pages.filter(F.col("end_run_ts") == instant(latest_run_ts))
        tx.replace(
            FLAT_COURIERS, _parse_page_records(responses, latest_pages, COURIER_RECORD)
        )
    return True


def reload_deliveries(
    warehouse: Warehouse, responses: DataFrame, first_day: date, last_day: date
) -> bool:
    """Replace the flat deliveries ordered in a date range with those from the range fetches in ``responses``.

    Unlike a dynamic partition overwrite, this also deletes days that are no longer in the feed. Only the months
    that overlap the range are rewritten. Returns False and changes nothing if no range fetch is complete.
    """
    responses = responses.filter(F.col("feed_name") == "deliveries")
    pages = select_complete_pages(responses).filter(F.col("to_ts").isNotNull())
    if pages.isEmpty():
        log.warning("No range fetch is complete; flat_deliveries stays as it is")
        return False
    fetched = _parse_page_records(responses, pages, FLAT_DELIVERY_RECORD).select(
        FLAT_DELIVERIES.columns
    )
    in_range = is_in_date_range(F.col("order_ts"), first_day, last_day)
    reload_dates = warehouse.spark.range(1).select(
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("order_ts")
    )
    with warehouse.transaction() as tx:
        tx.rewrite(
            FLAT_DELIVERIES,
            reload_dates,
            lambda existing: replace_where(existing, fetched, in_range),
        )
    return True


def append_deliveries(warehouse: Warehouse, responses: DataFrame) -> None:
    """Append the records of the complete delivery fetches in ``responses`` to flat staging, without deduplication."""
    with warehouse.transaction() as tx:
        tx.append(
            FLAT_DELIVERIES, read_feed(responses, "deliveries", FLAT_DELIVERY_RECORD)
        )
