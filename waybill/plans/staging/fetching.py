"""Ingest the feeds into ``feed_pages``, audit the stored fetches, and resume interrupted ones.

Pending work is a DataFrame of *spans*: the unread offset ranges of a fetch. Each span is split across parallel
readers (*lanes*). Every response is persisted, so staging can be replayed without calling the service again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict
from datetime import date, datetime, timedelta
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.times import instant, start_of_day
from waybill.operators.joins import join_lookup
from waybill.operators.running import (
    max_before,
    with_row_numbers,
    with_running_aggregates,
)
from waybill.operators.skew import with_slices
from waybill.session import materialize
from waybill.sources.feed_client import PagingConfig, FeedSelection, Service, read_lane
from waybill.sources.folders import literal_rows
from waybill.sources.pages import (
    FETCH_KEY,
    FETCH_OFFSET_KEY,
    deduplicate_pages,
    find_fetch_ends,
    index_responses,
)
from waybill.sources.warehouse import Transaction, Warehouse
from waybill.tables import FEED_PAGES

# Every scheduled run refetches the deliveries in this window to pick up late-arriving and corrected records.
LOOKBACK = timedelta(days=7)

DEFAULT_PAGING = PagingConfig()

_SPAN_SCHEMA = (
    "feed_name string, fetch_id bigint, from_ts timestamp_ntz, to_ts timestamp_ntz, "
    "start_offset bigint, stop_offset bigint"
)
_RESPONSE_SCHEMA = (
    "feed_name string, fetch_id bigint, from_ts timestamp_ntz, to_ts timestamp_ntz, "
    "page_offset bigint, attempt int, http_status int, body string"
)
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "feed_name": pa.string(),
        "fetch_id": pa.int64(),
        "from_ts": pa.timestamp("us"),
        "to_ts": pa.timestamp("us"),
        "page_offset": pa.int64(),
        "attempt": pa.int32(),
        "http_status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 256


def build_scheduled_selections(
    run_ts: datetime, lookback: timedelta = LOOKBACK
) -> list[FeedSelection]:
    """Return the selections for a scheduled run: all couriers, deliveries in the lookback window and all restaurants."""
    return [
        FeedSelection("couriers"),
        FeedSelection("deliveries", from_ts=run_ts - lookback),
        FeedSelection("restaurants"),
    ]


def build_range_selection(first_day: date, last_day: date) -> FeedSelection:
    """Select the deliveries ordered in a date range. It ends at the next midnight to cover the last second too."""
    return FeedSelection(
        "deliveries",
        start_of_day(first_day),
        start_of_day(last_day + timedelta(days=1)),
    )


def fetch_feeds(
    warehouse: Warehouse,
    service: Service,
    selections: Sequence[FeedSelection],
    run_ts: datetime,
    paging: PagingConfig = DEFAULT_PAGING,
) -> DataFrame:
    """Read each selection as a new fetch, append all responses to ``feed_pages``, and return them."""
    with warehouse.transaction() as tx:
        last_fetch_id = tx.read(FEED_PAGES).agg(F.max("fetch_id")).first()[0] or 0
        spans = [
            {**asdict(selection), "fetch_id": fetch_id, "start_offset": 0}
            for fetch_id, selection in enumerate(selections, start=last_fetch_id + 1)
        ]
        _append_responses(
            tx,
            fetch_spans(literal_rows(tx.spark, spans, _SPAN_SCHEMA), service, paging),
            run_ts,
        )
        return tx.read(FEED_PAGES).filter(F.col("fetch_id") > last_fetch_id)


def resume_fetches(
    warehouse: Warehouse,
    service: Service,
    since: datetime,
    run_ts: datetime,
    paging: PagingConfig = DEFAULT_PAGING,
) -> int:
    """Request only the missing pages of fetches started at or after ``since``.

    Returns the number of incomplete fetches that have aged out of that window since the last run.
    """
    with warehouse.transaction() as tx:
        responses = tx.read(FEED_PAGES)
        fetch_starts = responses.groupBy(*FETCH_KEY).agg(
            F.min("run_ts").alias("begun_ts")
        )
        last_run_ts = responses.agg(F.max("run_ts")).first()[0] or run_ts
        was_resumable = F.col("begun_ts") + F.lit(
            max(run_ts - last_run_ts, timedelta(0))
        ) >= instant(since)
        fetch_starts = materialize(fetch_starts.filter(was_resumable))
        spans = materialize(
            find_unread_spans(
                join_lookup(responses, fetch_starts, FETCH_KEY, "left_semi")
            )
        )
        spans, is_resumable = join_lookup(spans, fetch_starts, FETCH_KEY), F.col(
            "begun_ts"
        ) >= instant(since)
        if not spans.filter(is_resumable).isEmpty():
            _append_responses(
                tx,
                fetch_spans(
                    spans.filter(is_resumable).drop("begun_ts"), service, paging
                ),
                run_ts,
            )
        return spans.filter(~is_resumable).select(*FETCH_KEY).distinct().count()


def find_unread_spans(responses: DataFrame) -> DataFrame:
    """Return the offset gaps in each fetch, plus an open-ended span for each fetch that never reached an empty page."""
    response_index = materialize(index_responses(responses))
    unique_pages = materialize(deduplicate_pages(response_index))
    page_end = F.col("page_offset") + F.col("record_count")
    is_empty = F.col("record_count") == 0

    order_by = ["page_offset"]
    pages_with_progress = with_running_aggregates(
        with_slices(unique_pages, FETCH_KEY, order_by),
        FETCH_KEY,
        order_by,
        read_to=max_before(page_end),
        has_ended=max_before(is_empty),
    )
    gaps = pages_with_progress.withColumn("stop_offset", F.col("page_offset")).filter(
        F.zeroifnull("read_to") < F.col("stop_offset")
    )
    time_bounds = response_index.groupBy(*FETCH_KEY).agg(
        F.min("from_ts").alias("from_ts"), F.max("to_ts").alias("to_ts")
    )
    progress = unique_pages.groupBy(*FETCH_KEY).agg(
        F.max(page_end).alias("read_to"), F.max(is_empty).alias("has_ended")
    )
    open_ended_spans = time_bounds.join(progress, FETCH_KEY, "left")
    return (
        gaps.unionByName(open_ended_spans, allowMissingColumns=True)
        .filter(~F.col("has_ended").eqNullSafe(True))
        .select(
            *FETCH_KEY,
            "from_ts",
            "to_ts",
            F.zeroifnull("read_to").alias("start_offset"),
            "stop_offset",
        )
    )


def fetch_spans(spans: DataFrame, service: Service, paging: PagingConfig) -> DataFrame:
    """Fetch all spans and return the responses. One task runs per lane, which limits the load on the service."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for span in (span for batch in batches for span in batch.to_pylist()):
            selection = FeedSelection(span["feed_name"], span["from_ts"], span["to_ts"])
            responses = read_lane(
                service,
                paging,
                selection,
                span["lane"],
                span["start_offset"],
                span["stop_offset"],
            )
            while rows := [
                span | vars(response)
                for response in islice(responses, _RESPONSES_PER_BATCH)
            ]:
                yield pa.RecordBatch.from_pylist(rows, _RESPONSE_ARROW_SCHEMA)

    # Short spans use only their first lanes, so offset the partition by a hash of the span to avoid skew.
    partition_id = F.pmod(
        F.hash(*FETCH_KEY, "start_offset").cast("bigint") + F.col("lane"),
        F.lit(paging.lanes),
    ).cast("int")
    span_lanes = spans.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(paging.lanes - 1)))
    )
    return span_lanes.repartitionById(paging.lanes, partition_id).mapInArrow(
        fetch_partition, _RESPONSE_SCHEMA
    )


def _append_responses(tx: Transaction, responses: DataFrame, run_ts: datetime) -> None:
    # Materialize before assigning ids: recomputation would call the service again and could return different responses.
    materialized = materialize(responses)
    last_page_id = tx.reserve_ids(FEED_PAGES, materialized.count())
    numbered = with_row_numbers(
        materialized,
        ["fetch_id", "page_offset", "attempt"],
        "page_id",
        after=last_page_id,
    )
    tx.append(FEED_PAGES, numbered.withColumn("run_ts", instant(run_ts)))


def audit_fetches(responses: DataFrame) -> DataFrame:
    """Report each fetch's completion status and its counts of records, failed responses, and duplicate and missing pages."""
    response_index = materialize(index_responses(responses))
    unique_pages = materialize(deduplicate_pages(response_index))
    response_counts = response_index.groupBy(*FETCH_KEY).agg(
        F.count("*").alias("responses"), F.count("record_count").alias("good")
    )

    page_starts = unique_pages.select(
        *FETCH_KEY,
        F.col("page_offset").alias("next_offset"),
        F.lit(True).alias("has_next"),
    )
    page_stats = (
        join_lookup(
            unique_pages.select(*FETCH_OFFSET_KEY, "record_count"),
            materialize(find_fetch_ends(unique_pages)),
            FETCH_KEY,
        )
        .withColumn("next_offset", F.col("page_offset") + F.col("record_count"))
        .join(page_starts, [*FETCH_KEY, "next_offset"], "left")
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("counted"),
            F.max("end_offset").alias("end_offset"),
            F.sum(
                F.when(
                    F.col("page_offset") < F.col("end_offset"), F.col("record_count")
                )
            ).alias("records"),
            F.count_if((F.col("record_count") > 0) & F.col("has_next").isNull()).alias(
                "missing"
            ),
        )
    )
    return response_counts.join(page_stats, FETCH_KEY, "left").select(
        *FETCH_KEY,
        "responses",
        (F.col("responses") - F.col("good")).alias("failed_responses"),
        (F.col("good") - F.zeroifnull("counted")).alias("repeated_pages"),
        F.col("end_offset").isNotNull().alias("is_complete"),
        F.zeroifnull("records").alias("record_count"),
        F.zeroifnull("missing").alias("missing_pages"),
    )
