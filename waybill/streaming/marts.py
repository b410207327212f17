"""Streaming jobs for the ledger and settlement marts.

Neither uses a streaming aggregation: a correction can move a delivery to another courier or month, one rating can
change the pay for a whole month, and order counts must be exact. Instead, each batch updates the affected mart rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.money import NARROW_TOTAL_TYPE
from waybill.operators.joins import join_batch
from waybill.operators.merge import semi_join
from waybill.plans.detail.writes import upsert_facts
from waybill.plans.marts import settlement
from waybill.plans.marts.running_ledger import refresh_running_ledger
from waybill.session import materialize, materialize_by_key
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL, merge_batch, start_stream
from waybill.streaming.deliveries import LATEST_DELIVERIES, upsert_latest
from waybill.tables import (
    ORDERS,
    RESTAURANT_DAY_KEY,
    RESTAURANTS,
    SETTLEMENTS,
    TIMESTAMPS,
    Table,
)

_LEDGER_VERSIONS = replace(LATEST_DELIVERIES, name="ledger_delivery_versions")

_COUNTED_ORDERS = Table(
    "counted_orders",
    {"order_id": "bigint", "settlement_date": "date"},
    dated_by="settlement_date",
)

_UNROUNDED_TOTALS = Table(
    "settlement_totals",
    {
        "restaurant_id": "bigint",
        "settlement_date": "date",
        "orders_count": "bigint",
        **dict.fromkeys(settlement.AMOUNT_COLUMNS, NARROW_TOTAL_TYPE),
    },
    dated_by="settlement_date",
)


def start_ledger_stream(
    warehouse: Warehouse, delivery_log: DataFrame, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain the fact table and the running ledger from raw deliveries, which may arrive out of order."""

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        latest_versions = upsert_latest(tx, batch, _LEDGER_VERSIONS)
        upsert_facts(tx, latest_versions.withColumnRenamed("log_id", "id"))
        refresh_running_ledger(tx)

    with warehouse.transaction() as tx:
        refresh_running_ledger(tx)
    return start_stream(delivery_log, warehouse, "ledger", apply_batch, every)


def start_settlements_stream(
    warehouse: Warehouse,
    sale_lines: DataFrame,
    as_of: datetime,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain the settlement report from sale lines, which may arrive out of order. Dimensions are static.

    Unrounded totals are stored separately, so amounts are rounded only once regardless of batch boundaries.
    """
    snapshot = warehouse.snapshot()
    orders = materialize(
        settlement.drop_undated_rows(
            settlement.get_closed_orders(
                snapshot.read(ORDERS), snapshot.read(TIMESTAMPS)
            )
        )
    )
    restaurants = snapshot.read(RESTAURANTS)

    def apply_batch(tx: Transaction, batch: DataFrame) -> None:
        order_totals = materialize_by_key(settlement.aggregate_order_totals(batch))
        amounts = _deduplicate_order_counts(
            tx, materialize(join_batch(orders, order_totals, ["order_id"], "inner"))
        )
        totals = merge_batch(
            tx, _UNROUNDED_TOTALS, amounts, RESTAURANT_DAY_KEY, settlement.daily_totals
        )
        tx.upsert(
            SETTLEMENTS,
            settlement.build_report_rows(totals, restaurants, as_of),
            RESTAURANT_DAY_KEY,
            replacing=totals,
        )

    return start_stream(sale_lines, warehouse, "settlements", apply_batch, every)


def _deduplicate_order_counts(tx: Transaction, amounts: DataFrame) -> DataFrame:
    """Set ``orders_count`` to 0 for orders counted in an earlier batch, and record the remaining orders as counted."""
    if tx.folders(_COUNTED_ORDERS):
        counted_orders = semi_join(
            tx.read(_COUNTED_ORDERS, months_of=amounts), amounts, ["order_id"]
        )
        flagged = amounts.join(
            counted_orders.select("order_id", F.lit(0).alias("recount")),
            "order_id",
            "left",
        )
        amounts = materialize(
            flagged.withColumn("orders_count", F.coalesce("recount", "orders_count"))
        )
    tx.append(_COUNTED_ORDERS, amounts.filter(F.col("orders_count") > 0))
    return amounts
