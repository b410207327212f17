"""Run all three layers. Each reads the previous layer's stored output, so an interrupted run is safe to retry."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from waybill.plans.detail.loads import FAILED, LoadResult, load_detail_store
from waybill.plans.marts.refresh import LedgerResult, refresh_marts
from waybill.plans.staging.landing import stage_feeds
from waybill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunResult:
    """The result of each layer. ``ledger`` is None if a load failed, because the mart refresh is then skipped."""

    records_landed: dict[str, int]
    loads: tuple[LoadResult, ...]
    ledger: LedgerResult | None


def run_warehouse(warehouse: Warehouse, as_of: datetime) -> RunResult:
    """Stage the stored feed pages, load the detail store and refresh both marts."""
    records_landed = stage_feeds(warehouse)
    load_results = load_detail_store(warehouse)
    has_failed = any(result.outcome == FAILED for result in load_results)
    return RunResult(
        records_landed,
        load_results,
        None if has_failed else refresh_marts(warehouse, as_of),
    )
