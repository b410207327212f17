"""Registries of the built-in queries and the tables that need periodic compaction, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from waybill.plans.activity import queries as activity
from waybill.plans.detail import queries as detail
from waybill.plans.detail.quarantine import QUARANTINE
from waybill.plans.extracts import queries as extracts
from waybill.plans.finance import queries as finance
from waybill.plans.history import queries as history
from waybill.plans.history.changes import COMPACTED_LOG
from waybill.plans.marts import queries as marts
from waybill.plans.marts.restatement import ADJUSTMENTS
from waybill.plans.models import queries as models
from waybill.plans.quality import queries as quality
from waybill.plans.staging import queries as staging
from waybill.plans.staging.landing import COURIER_FEED, DELIVERY_FEED
from waybill.streaming import queries as streaming
from waybill.streaming.deliveries import (
    COURIER_WAIT_TIMES,
    DELIVERY_CHANGES,
    LATEST_DELIVERIES,
)
from waybill.tables import COURIERS, DELIVERIES, FEED_PAGES, Table

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        staging,
        detail,
        marts,
        quality,
        extracts,
        history,
        activity,
        finance,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

INCREMENTAL_TABLES: dict[str, Table] = {
    table.name: table
    for table in (
        *(
            FEED_PAGES,
            COURIER_FEED.log,
            COURIER_FEED.journal,
            COMPACTED_LOG,
            DELIVERY_FEED.journal,
        ),
        *(COURIERS, DELIVERIES, QUARANTINE, ADJUSTMENTS),
        *(LATEST_DELIVERIES, DELIVERY_CHANGES, COURIER_WAIT_TIMES),
    )
}
