"""An incrementally maintained ledger that recomputes only the courier-months affected by each load.

It is provisional: unlike the payout ledger, it does not enforce constraints, so a courier who is not yet in the
dimension appears with a null name.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from waybill.functions.times import settlement_period
from waybill.operators.joins import join_lookup
from waybill.operators.merge import semi_join
from waybill.plans.detail.writes import STALE_COURIER_MONTHS
from waybill.plans.marts.ledger import monthly_ledger
from waybill.session import materialize
from waybill.sources.warehouse import Snapshot, Transaction
from waybill.tables import COURIER_MONTH_KEY, COURIERS, DELIVERIES, LEDGER_TYPES, Table

# refresh_no is the refresh that last computed the row; 0 is the initial full build.
RUNNING_LEDGER = Table(
    "running_courier_ledger",
    {**LEDGER_TYPES, "refresh_no": "int"},
    dated_by="make_date(settlement_year, settlement_month, 1)",
)

_REFRESH_NO_KEY = f"{RUNNING_LEDGER.name}.refresh_no"
_LAST_COURIER_KEY = f"{RUNNING_LEDGER.name}.last_courier"


def get_last_refresh_no(snapshot: Snapshot) -> int:
    """Return the number of the latest refresh that changed the ledger, or 0 if there is none."""
    return snapshot.marks.get(_REFRESH_NO_KEY, 0)


def refresh_running_ledger(tx: Transaction) -> None:
    """Update the running ledger from the stored facts and couriers. The first call does a full build.

    After that, every load records the courier-months it changes in the same commit as the facts, so no change is
    missed if a job is interrupted between a load and the refresh.
    """
    if tx.has(RUNNING_LEDGER):
        _recompute_stale_months(tx)
    else:
        ledger = monthly_ledger(tx.read(DELIVERIES), tx.read(COURIERS))
        tx.replace(RUNNING_LEDGER, ledger.withColumn("refresh_no", F.lit(0)))
        tx.marks[_REFRESH_NO_KEY] = 0
    tx.clear(STALE_COURIER_MONTHS)
    tx.marks[_LAST_COURIER_KEY] = tx.highest_id(COURIERS)


def _recompute_stale_months(tx: Transaction) -> None:
    couriers = tx.read(COURIERS)
    new_couriers = couriers.filter(F.col("id") > tx.marks[_LAST_COURIER_KEY])
    new_courier_keys = semi_join(
        tx.read(RUNNING_LEDGER).select(COURIER_MONTH_KEY), new_couriers, ["courier_id"]
    )
    stale_keys = materialize(
        tx.read(STALE_COURIER_MONTHS).unionByName(new_courier_keys).distinct()
    )
    if stale_keys.isEmpty():
        return
    stale_months = stale_keys.select(F.expr(RUNNING_LEDGER.dated_by).alias("order_ts"))
    facts = tx.read(DELIVERIES, months_of=stale_months).select(
        "*", *settlement_period("order_ts")
    )
    recomputed = monthly_ledger(
        join_lookup(facts, stale_keys, COURIER_MONTH_KEY, "left_semi"), couriers
    )
    tx.marks[_REFRESH_NO_KEY] += 1
    updates = recomputed.withColumn("refresh_no", F.lit(tx.marks[_REFRESH_NO_KEY]))
    tx.upsert(RUNNING_LEDGER, updates, COURIER_MONTH_KEY, replacing=stale_keys)
