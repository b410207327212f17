"""Ingest the records of complete fetches into the raw logs, once per page, without validating or deduplicating them.

Each log has a journal table that tracks the pages seen and buffers the bodies of those whose fetch was still
incomplete. Responses can therefore be batched in any way, or replayed, and the log ends up with the same records.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import broadcast_if_small, join_lookup
from waybill.operators.merge import semi_join
from waybill.operators.records import RecordSchema
from waybill.operators.running import with_sum_before
from waybill.session import materialize, materialize_with_metrics, inherit_size_bound
from waybill.sources.pages import (
    FETCH_KEY,
    FETCH_OFFSET_KEY,
    deduplicate_pages,
    index_responses,
    explode_page_records,
)
from waybill.sources.payloads import COURIER_RECORD, DELIVERY_RECORD, parse_log
from waybill.sources.warehouse import Snapshot, Transaction, Warehouse
from waybill.tables import FEED_PAGES, RAW_COURIERS, RAW_DELIVERIES, Table

_INDEX_TYPES = {
    "feed_name": "string",
    "fetch_id": "bigint",
    "page_offset": "bigint",
    "page_id": "bigint",
    "run_ts": "timestamp_ntz",
    "record_count": "int",
}
_ARRIVAL_ORDER = ["run_ts", "fetch_id", "page_offset"]


@dataclass(frozen=True)
class Feed:
    """A feed's ingestion config: a SQL predicate selecting its responses, the target raw log and the business key."""

    responses: str
    raw_log: Table
    business_key: RecordSchema

    @property
    def log(self) -> Table:
        """The raw log table with lineage columns for each record's source page and position."""
        return self.raw_log.with_columns(page_id="bigint", record_no="int")

    @property
    def journal(self) -> Table:
        return Table(f"{self.raw_log.name}_pages", {**_INDEX_TYPES, "body": "string"})


COURIER_FEED = Feed(
    "feed_name = 'couriers'", RAW_COURIERS, COURIER_RECORD.only("courier_id")
)

# Fetches with an upper bound are range reloads, which go to flat staging instead.
DELIVERY_FEED = Feed(
    "feed_name = 'deliveries' AND to_ts IS NULL",
    RAW_DELIVERIES,
    DELIVERY_RECORD.only("delivery_id"),
)


def stage_feeds(warehouse: Warehouse) -> dict[str, int]:
    """Stage couriers, then deliveries. Return the number of records appended to each log."""
    return {
        feed.raw_log.name: stage_feed(warehouse, feed)
        for feed in (COURIER_FEED, DELIVERY_FEED)
    }


def stage_feed(warehouse: Warehouse, feed: Feed) -> int:
    """Ingest a feed's ``feed_pages`` rows past the last run's watermark. Return the number of records appended."""
    watermark_key = f"{feed.raw_log.name}.last_page_id"
    with warehouse.transaction() as tx:
        responses = tx.read(FEED_PAGES)
        if watermark_key in tx.marks:
            responses = responses.filter(F.col("page_id") > tx.marks[watermark_key])
        max_page_id = responses.agg(F.max("page_id")).first()[0]
        if max_page_id is None:
            return 0
        tx.marks[watermark_key] = max_page_id
        return ingest_pages(tx, feed, responses)


def ingest_pages(tx: Transaction, feed: Feed, responses: DataFrame) -> int:
    """Process a batch of responses, append the records of newly complete fetches and return the number appended."""
    responses = responses.filter(feed.responses)
    is_new, is_due = F.col("is_new"), F.col("is_due")
    pages, (
        new_page_count,
        due_buffered_page_count,
        min_withdrawn_page_id,
        due_record_count,
    ) = materialize_with_metrics(
        _classify_pages(tx, feed, responses),
        F.count_if(is_new),
        F.count_if(is_due & ~is_new),
        F.min(F.when(F.col("is_withdrawn"), F.col("page_id"))),
        F.zeroifnull(F.sum(F.when(is_due, F.col("record_count")))),
    )

    if due_record_count:
        due_pages = _with_id_offsets(
            inherit_size_bound(pages, pages.filter(is_due)),
            tx.reserve_ids(feed.log, due_record_count),
        )
        records = explode_page_records(
            responses, inherit_size_bound(due_pages, due_pages.filter(is_new))
        )
        if due_buffered_page_count:
            records = records.unionByName(
                explode_page_records(tx.read(feed.journal), due_pages.filter(~is_new))
            )
        log_columns = {
            "id": F.col("last_id") + F.col("record_no"),
            "update_ts": F.col("run_ts"),
        }
        tx.append(feed.log, records.withColumns(log_columns))
    if min_withdrawn_page_id is not None:
        # A late-arriving empty page lowered a fetch's end offset, so delete the records ingested beyond it.
        candidates = (
            tx.read(feed.log)
            .filter(F.col("page_id") >= min_withdrawn_page_id)
            .select("id", "page_id")
        )
        tx.remove(
            feed.log, semi_join(candidates, pages.filter("is_withdrawn"), ["page_id"])
        )
    if new_page_count:
        tx.append(
            feed.journal,
            _build_journal_entries(
                responses, inherit_size_bound(pages, pages.filter(is_new))
            ),
        )
    return due_record_count


def _classify_pages(tx: Transaction, feed: Feed, responses: DataFrame) -> DataFrame:
    """Return the deduplicated new and journaled pages of this batch's fetches, flagged for ingestion or deletion."""
    incoming_pages = deduplicate_pages(index_responses(responses).select(*_INDEX_TYPES))
    pages = materialize(incoming_pages.withColumn("is_new", F.lit(True)))
    if tx.has(feed.journal):
        fetch_keys = materialize(pages.select(*FETCH_KEY).distinct())
        journaled_pages = join_lookup(
            tx.read(feed.journal).select(*_INDEX_TYPES),
            fetch_keys,
            FETCH_KEY,
            "left_semi",
        )
        new_pages = pages.join(journaled_pages, FETCH_OFFSET_KEY, "left_anti")
        pages = materialize(
            new_pages.unionByName(journaled_pages.withColumn("is_new", F.lit(False)))
        )

    offset = F.col("page_offset")
    is_journaled = ~F.col("is_new")
    end_offsets = (
        pages.filter(F.col("record_count") == 0)
        .groupBy(*FETCH_KEY)
        .agg(
            F.min(offset).alias("end_offset"),
            F.min(F.when(is_journaled, offset)).alias("earlier_end_offset"),
        )
    )
    is_before_end = (offset < F.col("end_offset")).eqNullSafe(True)
    was_ingested = is_journaled & (offset < F.col("earlier_end_offset")).eqNullSafe(
        True
    )
    return join_lookup(pages, materialize(end_offsets), FETCH_KEY).withColumns(
        {
            "is_due": is_before_end & ~was_ingested,
            "is_withdrawn": was_ingested & ~is_before_end,
        }
    )


def _with_id_offsets(pages: DataFrame, max_id: int) -> DataFrame:
    """Add the log id that precedes each page's first record. Assigning ids per page avoids shuffling the records."""
    cumulative_counts = with_sum_before(
        pages, _ARRIVAL_ORDER, "earlier", F.col("record_count")
    )
    last_id = (F.col("earlier") + max_id).alias("last_id")
    return materialize(
        cumulative_counts.select("page_id", "run_ts", "record_count", "is_new", last_id)
    )


def _build_journal_entries(responses: DataFrame, pages: DataFrame) -> DataFrame:
    is_pending = F.col("end_offset").isNull()
    pending_pages = broadcast_if_small(
        inherit_size_bound(pages, pages.filter(is_pending))
    )
    pending_entries = responses.select("page_id", "body").join(pending_pages, "page_id")
    return pending_entries.unionByName(
        pages.filter(~is_pending), allowMissingColumns=True
    )


def read_ingested_records(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return the raw log rows ingested from pages, each with its business key if that is a string."""
    ingested_records = snapshot.read(feed.log).filter(F.col("page_id").isNotNull())
    columns = [
        "page_id",
        "record_no",
        "id",
        "object_value",
        "update_ts",
        *feed.business_key.columns,
    ]
    return parse_log(ingested_records, feed.business_key).select(*columns)


def build_staging_report(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Report the response count, ingested record count and resulting log size for each scheduled run of a feed."""
    log_df = snapshot.read(feed.log)
    has_page = F.col("page_id").isNotNull()
    ingested_counts = (
        log_df.filter(has_page)
        .groupBy(F.col("update_ts").alias("run_ts"))
        .agg(F.count("*").alias("records_landed"))
    )
    responses_by_run = (
        snapshot.read(FEED_PAGES).filter(feed.responses).groupBy("feed_name", "run_ts")
    )
    # The window input is small: one row per scheduled run.
    running_total = F.sum("records_landed").over(
        Window.partitionBy("feed_name").orderBy("run_ts")
    )
    return (
        responses_by_run.agg(F.count("*").alias("responses"))
        .join(ingested_counts, "run_ts", "left")
        .fillna({"records_landed": 0})
        .withColumn("log_rows", running_total + log_df.filter(~has_page).count())
        .select("feed_name", "run_ts", "responses", "records_landed", "log_rows")
    )
