"""Extract entry points."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.times import format_timestamp, instant, is_in_date_range
from waybill.operators.joins import join_lookup
from waybill.operators.merge import lookup_by_keys
from waybill.operators.paging import get_sorted_page
from waybill.plans.period import AS_OF, RELOAD_FIRST_DAY, RELOAD_LAST_DAY
from waybill.plans.staging.fetching import LOOKBACK
from waybill.sources.folders import read_table
from waybill.sources.jdbc import Database
from waybill.tables import COURIERS, DELIVERIES, FLAT_DELIVERIES


def lookup_deliveries(
    spark: SparkSession, folder: str, *, keys: DataFrame | None = None
) -> DataFrame:
    """Return the fact row and courier name for each ``delivery_id`` in ``keys`` (default: the flat staging table)."""
    facts = read_table(spark, folder, DELIVERIES)
    matched = lookup_by_keys(
        facts,
        read_table(spark, folder, FLAT_DELIVERIES) if keys is None else keys,
        ["delivery_id"],
    )
    courier_names = read_table(spark, folder, COURIERS).select(
        "courier_id", "courier_name"
    )
    return join_lookup(matched, courier_names, ["courier_id"], keys_like=facts).select(
        *DELIVERIES.columns, "courier_name"
    )


def lookup_couriers(
    spark: SparkSession, folder: str, *, keys: DataFrame | None = None
) -> DataFrame:
    """Return the dimension row for each ``courier_id`` in ``keys`` (default: the flat staging table)."""
    keys = read_table(spark, folder, FLAT_DELIVERIES) if keys is None else keys
    return lookup_by_keys(
        read_table(spark, folder, COURIERS), keys, ["courier_id"]
    ).select(COURIERS.columns)


def recent_deliveries(
    spark: SparkSession,
    folder: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return the flat deliveries ordered at or after ``as_of - lookback``, adding the order time as a string."""
    order_ts = F.col("order_ts")
    recent = read_table(spark, folder, FLAT_DELIVERIES).filter(
        order_ts >= instant(as_of - lookback)
    )
    return recent.withColumn("order_time_text", format_timestamp(order_ts))


def deliveries_in_date_range(
    spark: SparkSession,
    folder: str,
    *,
    first_day: date = RELOAD_FIRST_DAY,
    last_day: date = RELOAD_LAST_DAY,
) -> DataFrame:
    """Return the flat deliveries ordered in an inclusive date range: the rows a reload of that range would replace."""
    return read_table(spark, folder, FLAT_DELIVERIES).filter(
        is_in_date_range(F.col("order_ts"), first_day, last_day)
    )


def sorted_delivery_page(
    spark: SparkSession,
    folder: str,
    *,
    sort_field: str = "order_ts",
    direction: str = "asc",
    limit: int = 50,
    offset: int = 500,
) -> DataFrame:
    """Return one page of the fact table in a deterministic order, with each row's position in the full result."""
    return get_sorted_page(
        read_table(spark, folder, DELIVERIES),
        sort_field,
        direction,
        "delivery_id",
        limit,
        offset,
    )


def database_roundtrip(
    spark: SparkSession, folder: str, *, database: Database | None = None
) -> DataFrame:
    """Write the fact table to a relational database (default: the session's database) and read it back."""
    database = database or Database.of_session(spark)
    database.replace_table(DELIVERIES.name, read_table(spark, folder, DELIVERIES))
    return database.read_table(spark, DELIVERIES.name, split_by="id")
