"""Restate payouts after late-arriving data by computing the amounts to pay or recover since the last restatement.

The baseline ledger for adjustments is provisional, so it is stored even if a constraint violation blocks its payout.
It is replaced in the same commit that writes the adjustments, so an interrupted job neither loses nor duplicates any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.money import MONEY_TYPE
from waybill.plans.marts.ledger import compute_ledger_adjustments
from waybill.plans.marts.refresh import rebuild_ledger
from waybill.sources.warehouse import Transaction
from waybill.tables import COURIER_MONTH_KEY, LEDGER, LEDGER_TYPES, Table

RESTATED_LEDGER = Table("restated_courier_ledger", LEDGER_TYPES)

ADJUSTMENTS = Table(
    "ledger_adjustments",
    {
        "restatement_no": "int",
        **{column: LEDGER_TYPES[column] for column in COURIER_MONTH_KEY},
        "change_kind": "string",
        **dict.fromkeys(["old_orders_count", "new_orders_count"], "int"),
        **dict.fromkeys(["old_reward_sum", "new_reward_sum", "adjustment"], MONEY_TYPE),
    },
)


def init_restatement_baseline(tx: Transaction) -> None:
    """Create a missing baseline from the stored ledger, or else the stored facts. Call before loading late data."""
    if not tx.has(RESTATED_LEDGER):
        tx.replace(
            RESTATED_LEDGER,
            tx.read(LEDGER) if tx.has(LEDGER) else rebuild_ledger(tx).rows,
        )


def restate(tx: Transaction) -> DataFrame:
    """Rebuild the ledger, then append and return its adjustments under the next ``restatement_no``."""
    new_ledger = rebuild_ledger(tx).rows
    restatement_no = tx.reserve_ids(ADJUSTMENTS, 1) + 1
    adjustments = compute_ledger_adjustments(tx.read(RESTATED_LEDGER), new_ledger)
    tx.append(
        ADJUSTMENTS, adjustments.withColumn("restatement_no", F.lit(restatement_no))
    )
    tx.replace(RESTATED_LEDGER, new_ledger)
    return (
        tx.read(ADJUSTMENTS)
        .filter(F.col("restatement_no") == restatement_no)
        .drop("restatement_no")
    )
