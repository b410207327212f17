"""Constraints that a ledger must satisfy before it is stored and used for payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.constraints import Rules, find_duplicate_keys
from waybill.operators.joins import join_lookup
from waybill.session import materialize
from waybill.tables import COURIER_MONTH_KEY, LEDGER_COLUMNS, SETTLEMENT_PERIOD

_MEASURES = [
    column
    for column in LEDGER_COLUMNS
    if column not in (*COURIER_MONTH_KEY, "courier_name")
]


def build_ledger_constraints() -> Rules:
    """Build the validation rules to apply to the output of ``with_duplicate_key_counts``."""
    return {
        **{f"not_null:{column}": F.col(column).isNull() for column in LEDGER_COLUMNS},
        **{f"positive:{column}": F.col(column) <= 0 for column in SETTLEMENT_PERIOD},
        **{f"not_negative:{column}": F.col(column) < 0 for column in _MEASURES},
        "unique_key": F.col("row_count").isNotNull(),
    }


def with_duplicate_key_counts(ledger: DataFrame) -> DataFrame:
    """Add a ``row_count`` to rows with a duplicate courier-month key. The ledger should be checkpointed."""
    return join_lookup(
        ledger,
        materialize(find_duplicate_keys(ledger, COURIER_MONTH_KEY)),
        COURIER_MONTH_KEY,
    )
