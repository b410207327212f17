"""Record schemas for the three feeds, and parsers that turn raw log payloads into typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import MONEY_TYPE
from waybill.functions.values import AMOUNT, NUMBER, RATING, TEXT, TIME
from waybill.operators.layout import repartition_small_scan
from waybill.operators.records import Field, RecordSchema, problem, parse_records

COURIER_RECORD = RecordSchema(
    [Field("_id", "courier_id", TEXT), Field("name", "courier_name", TEXT)]
)

RESTAURANT_RECORD = RecordSchema(
    [Field("_id", "restaurant_key", TEXT), Field("name", "restaurant_name", TEXT)]
)

# Delivery schema for flat staging, matching the source payload.
FLAT_DELIVERY_RECORD = RecordSchema(
    [
        Field("order_id", "order_id", TEXT),
        Field("order_ts", "order_ts", TIME),
        Field("delivery_id", "delivery_id", TEXT),
        Field("courier_id", "courier_id", TEXT),
        Field("address", "address", TEXT),
        Field("delivery_ts", "delivery_ts", TIME),
        Field("rate", "rate", NUMBER),
        Field("sum", "order_sum", AMOUNT),
        Field("tip_sum", "tip_sum", AMOUNT),
    ]
)

# Delivery schema for the fact table: omits the address and requires a positive integer rating.
DELIVERY_RECORD = RecordSchema(
    [
        Field("delivery_id", "delivery_id", TEXT),
        Field("courier_id", "courier_id", TEXT),
        Field("order_id", "order_id", TEXT),
        Field("order_ts", "order_ts", TIME),
        Field("delivery_ts", "delivery_ts", TIME),
        Field("rate", "rate", RATING),
        Field("sum", "order_sum", AMOUNT),
        Field("tip_sum", "tip_sum", AMOUNT),
    ]
)


def parse_log(log_df: DataFrame, record_schema: RecordSchema) -> DataFrame:
    """Parse every row of a raw log, adding its typed fields, ``is_valid`` and ``problems``."""
    return parse_records(repartition_small_scan(log_df, "id"), record_schema)


def parse_valid_couriers(log_df: DataFrame) -> DataFrame:
    """Parse the raw courier log and return the valid rows, including duplicates."""
    return (
        parse_log(log_df, COURIER_RECORD)
        .filter("is_valid")
        .select("id", "update_ts", *COURIER_RECORD.columns)
    )


def parse_valid_deliveries(log_df: DataFrame) -> DataFrame:
    """Parse the raw delivery log and return the valid delivery versions, including duplicates."""
    return (
        parse_log(log_df, DELIVERY_RECORD)
        .filter("is_valid")
        .select("id", "update_ts", *DELIVERY_RECORD.columns)
    )


def parse_deliveries_with_default_amounts(log_df: DataFrame) -> DataFrame:
    """Like ``parse_valid_deliveries``, but default missing amounts to 0.

    ``sum_defaulted`` and ``tip_defaulted`` flag the affected rows. Explicit nulls and invalid amounts get no default.
    """
    allowed_errors = [problem("sum", "missing"), problem("tip_sum", "missing")]
    defaulted_flags = {
        "sum_defaulted": F.isnull("order_sum"),
        "tip_defaulted": F.isnull("tip_sum"),
    }
    return (
        parse_log(log_df, DELIVERY_RECORD)
        .filter(
            F.col("is_valid")
            | F.forall("problems", lambda error: error.isin(*allowed_errors))
        )
        .withColumns(defaulted_flags)
        .withColumns(
            {
                column: F.zeroifnull(column).cast(MONEY_TYPE)
                for column in ("order_sum", "tip_sum")
            }
        )
        .select("id", "update_ts", *DELIVERY_RECORD.columns, *defaulted_flags)
    )
