"""Table definitions for the three warehouse layers: staging, detail store and marts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from waybill.functions.money import MONEY_TYPE


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``dated_by`` is a SQL expression for a row's date. When set, the table is partitioned by the month of that
    date, so a job reads or overwrites only the partitions it needs.
    """

    name: str
    types: Mapping[str, str]
    dated_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {data_type}" for column, data_type in self.types.items()
        )

    @property
    def corrections(self) -> Table:
        """The companion table of updates and deletes for this table, keyed by the first column."""
        return Table(
            f"{self.name}_corrections",
            {**self.types, "correction_no": "int", "is_removed": "boolean"},
        )

    def with_columns(self, **types: str) -> Table:
        """Return a copy with additional columns, which are read as null from files that lack them."""
        return replace(self, types={**self.types, **types})


# Staging

FEED_PAGES = Table(
    "feed_pages",
    {
        "page_id": "bigint",
        "fetch_id": "bigint",
        "feed_name": "string",
        "run_ts": "timestamp_ntz",
        "from_ts": "timestamp_ntz",
        "to_ts": "timestamp_ntz",
        "page_offset": "bigint",
        "http_status": "int",
        "body": "string",
    },
)

RAW_LOG_TYPES = {"id": "bigint", "object_value": "string", "update_ts": "timestamp_ntz"}
RAW_COURIERS = Table("raw_couriers", RAW_LOG_TYPES)
RAW_DELIVERIES = Table("raw_deliveries", RAW_LOG_TYPES)

FLAT_COURIERS = Table(
    "flat_couriers", {"courier_id": "string", "courier_name": "string"}
)

FLAT_DELIVERIES = Table(
    "flat_deliveries",
    {
        "order_id": "string",
        "order_ts": "timestamp_ntz",
        "delivery_id": "string",
        "courier_id": "string",
        "address": "string",
        "delivery_ts": "timestamp_ntz",
        "rate": "double",
        "order_sum": MONEY_TYPE,
        "tip_sum": MONEY_TYPE,
    },
    dated_by="order_ts",
)

# Detail store

WORKFLOW_SETTINGS = Table(
    "wf_settings",
    {"id": "bigint", "workflow_key": "string", "workflow_settings": "string"},
)

COURIERS = Table(
    "dm_couriers",
    {
        "id": "bigint",
        "courier_id": "string",
        "courier_name": "string",
        "active_from": "timestamp_ntz",
        "active_to": "timestamp_ntz",
    },
)

DELIVERY_TYPES = {
    "delivery_id": "string",
    "courier_id": "string",
    "order_id": "string",
    "order_ts": "timestamp_ntz",
    "delivery_ts": "timestamp_ntz",
    "rate": "int",
    "order_sum": MONEY_TYPE,
    "tip_sum": MONEY_TYPE,
}
DELIVERY_COLUMNS = list(DELIVERY_TYPES)
CORRECTABLE_COLUMNS = [column for column in DELIVERY_COLUMNS if column != "delivery_id"]
DELIVERIES = Table(
    "fct_deliveries", {"id": "bigint", **DELIVERY_TYPES}, dated_by="order_ts"
)

RESTAURANTS = Table(
    "dm_restaurants",
    {"id": "bigint", "restaurant_name": "string", "active_to": "timestamp_ntz"},
)

TIMESTAMPS = Table(
    "dm_timestamps", {"id": "bigint", "ts": "timestamp_ntz", "order_date": "date"}
)

ORDERS = Table(
    "dm_orders",
    {
        "id": "bigint",
        "order_key": "string",
        "restaurant_id": "bigint",
        "timestamp_id": "bigint",
        "order_status": "string",
    },
)

SALE_LINES = Table(
    "fct_product_sales",
    {
        "order_id": "bigint",
        "total_sum": MONEY_TYPE,
        "bonus_payment": MONEY_TYPE,
        "bonus_grant": MONEY_TYPE,
    },
)

INPUT_TABLES = (
    FEED_PAGES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    FLAT_DELIVERIES,
    WORKFLOW_SETTINGS,
    COURIERS,
    DELIVERIES,
    RESTAURANTS,
    TIMESTAMPS,
    ORDERS,
    SALE_LINES,
)

# Marts

LEDGER_TYPES = {
    "courier_id": "string",
    "courier_name": "string",
    "settlement_year": "int",
    "settlement_month": "int",
    "orders_count": "int",
    "orders_total_sum": MONEY_TYPE,
    "rate_avg": "decimal(2,1)",
    "order_processing_fee": MONEY_TYPE,
    "courier_order_sum": MONEY_TYPE,
    "courier_tips_sum": MONEY_TYPE,
    "courier_reward_sum": MONEY_TYPE,
}
LEDGER_COLUMNS = list(LEDGER_TYPES)
SETTLEMENT_PERIOD = ["settlement_year", "settlement_month"]
COURIER_MONTH_KEY = ["courier_id", *SETTLEMENT_PERIOD]
LEDGER = Table("dm_courier_ledger", {"id": "bigint", **LEDGER_TYPES})

RESTAURANT_DAY_KEY = ["restaurant_id", "settlement_date"]
SETTLEMENTS = Table(
    "dm_settlement_report",
    {
        "restaurant_id": "bigint",
        "restaurant_name": "string",
        "settlement_date": "date",
        "orders_count": "int",
        "orders_total_sum": MONEY_TYPE,
        "orders_bonus_payment_sum": MONEY_TYPE,
        "orders_bonus_granted_sum": MONEY_TYPE,
        "order_processing_fee": MONEY_TYPE,
        "restaurant_reward_sum": MONEY_TYPE,
    },
    dated_by="settlement_date",
)
