"""Write the marts: upsert the settlement report, and validate and overwrite the ledger."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.constraints import violates_any_rule
from waybill.operators.merge import upsert_columns
from waybill.plans.marts import settlement
from waybill.plans.marts.constraints import (
    build_ledger_constraints,
    with_duplicate_key_counts,
)
from waybill.plans.marts.ledger import LedgerDefinition, monthly_ledger
from waybill.session import materialize
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import COURIERS, DELIVERIES, LEDGER, RESTAURANT_DAY_KEY, SETTLEMENTS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LedgerResult:
    """A computed ledger, with the number of violating rows for each constraint that blocked the write."""

    rows: DataFrame
    violating_rows: int
    violations: dict[str, int]

    @property
    def is_stored(self) -> bool:
        return self.violating_rows == 0


def rebuild_ledger(
    tx: Transaction, definition: LedgerDefinition = monthly_ledger
) -> LedgerResult:
    """Compute the ledger from the stored facts and overwrite the stored ledger, unless a row violates a constraint."""
    ledger = materialize(definition(tx.read(DELIVERIES), tx.read(COURIERS)))
    rules = build_ledger_constraints()
    checks = [violates_any_rule(rules), *rules.values()]
    violating_rows, *counts = (
        with_duplicate_key_counts(ledger)
        .agg(*(F.count_if(check) for check in checks))
        .first()
    )
    violations = {
        name: count for name, count in zip(rules, counts, strict=True) if count
    }
    if violating_rows:
        log.error(
            "The ledger was not stored: %s rows break %s", violating_rows, violations
        )
    else:
        # The checkpoint pins each row's partition and position, so the ids are deterministic across task retries.
        tx.replace(LEDGER, ledger.withColumn("id", F.monotonically_increasing_id() + 1))
    return LedgerResult(ledger, violating_rows, violations)


def merge_settlements(tx: Transaction, report: DataFrame) -> None:
    """Upsert the dated rows of a report, preserving stored restaurant names and stored rows absent from the report."""
    incoming = settlement.drop_undated_rows(report)
    if not tx.folders(SETTLEMENTS):
        tx.replace(SETTLEMENTS, incoming)
        return
    tx.rewrite(
        SETTLEMENTS,
        incoming,
        lambda existing: upsert_columns(
            existing, incoming, RESTAURANT_DAY_KEY, settlement.MEASURE_COLUMNS
        ),
    )


def refresh_marts(
    warehouse: Warehouse, as_of: datetime, definition: LedgerDefinition = monthly_ledger
) -> LedgerResult:
    """Run the mart job: rebuild the ledger and upsert the settlement report in one atomic transaction."""
    with warehouse.transaction() as tx:
        result = rebuild_ledger(tx, definition)
        if result.is_stored:
            merge_settlements(
                tx,
                settlement.compute_daily_settlements(
                    settlement.Sales.read(tx.read), as_of
                ),
            )
    return result
