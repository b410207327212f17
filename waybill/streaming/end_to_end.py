"""Keep all three warehouse layers up to date while another job ingests feed pages or raw rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from waybill.plans.end_to_end import run_warehouse
from waybill.plans.marts.settlement import SALES_TABLES
from waybill.plans.staging.landing import stage_feeds
from waybill.sources.warehouse import ConcurrentWriteError, Warehouse
from waybill.streaming.batches import DEFAULT_INTERVAL, start_foreach_batch
from waybill.tables import RAW_COURIERS, RAW_DELIVERIES

log = logging.getLogger(__name__)


def start_pipeline_stream(
    warehouse: Warehouse,
    trigger_interval: str | None = DEFAULT_INTERVAL,
    clock: Callable[[], datetime] = datetime.now,
) -> StreamingQuery:
    """Run staging on new warehouse commits, then run the loads and refresh the marts if their inputs changed.

    The stream reads only the commit log. Each job resumes from its own cursor, so batches are safe to replay.
    """
    processed_inputs = None

    def run_pipeline(_batch: DataFrame, _batch_id: int) -> None:
        nonlocal processed_inputs
        try:
            stage_feeds(warehouse)
            inputs = list(
                map(
                    warehouse.snapshot().folders,
                    (RAW_COURIERS, RAW_DELIVERIES, *SALES_TABLES),
                )
            )
            if inputs != processed_inputs:
                processed_inputs = (
                    inputs if run_warehouse(warehouse, clock()).ledger else None
                )
        except ConcurrentWriteError:
            log.warning(
                "Another job committed first; its commit starts the next attempt"
            )

    commits = warehouse.spark.readStream.text(warehouse.commits)
    return start_foreach_batch(
        commits, warehouse, "end_to_end", run_pipeline, trigger_interval
    )
