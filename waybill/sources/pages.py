"""Extract records from the stored responses of the paginated feed.

A *fetch* is one paginated read. A response is a *valid page* if its status is 200 and its body is a JSON array of
objects. Valid pages are deduplicated by fetch and offset, keeping the first one captured. The remaining empty page
with the lowest offset marks the end of the fetch; a fetch without one is incomplete and yields no records.

Pages are selected on a narrow index. Bodies are joined back on the unique page id only to be exploded into records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.json_text import count_objects, split_objects
from waybill.operators.joins import broadcast_if_small, join_lookup
from waybill.operators.layout import repartition_small_scan, with_columns_evaluated_once
from waybill.operators.merge import first_per_key
from waybill.session import materialize

FETCH_KEY = ["feed_name", "fetch_id"]
FETCH_OFFSET_KEY = [*FETCH_KEY, "page_offset"]


def index_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's status and body with a ``record_count``, which is null for invalid pages."""
    record_count = F.when(F.col("http_status") == 200, count_objects(F.col("body")))
    return with_columns_evaluated_once(
        repartition_small_scan(responses, "page_id"), {"record_count": record_count}
    ).drop("http_status", "body")


def deduplicate_pages(page_index: DataFrame) -> DataFrame:
    """Keep the first valid page for each fetch and offset."""
    return first_per_key(
        page_index.filter(F.col("record_count").isNotNull()),
        FETCH_OFFSET_KEY,
        "page_id",
    )


def find_fetch_ends(deduplicated_pages: DataFrame) -> DataFrame:
    """Return one row per complete fetch, with the ``end_offset`` and ``end_run_ts`` of its terminating empty page."""
    return (
        deduplicated_pages.filter(F.col("record_count") == 0)
        .groupBy(*FETCH_KEY)
        .agg(
            F.min("page_offset").alias("end_offset"),
            F.min_by("run_ts", "page_offset").alias("end_run_ts"),
        )
    )


def select_complete_pages(responses: DataFrame) -> DataFrame:
    """Return the deduplicated page index of complete fetches, up to and including each terminating empty page."""
    deduplicated_pages = materialize(deduplicate_pages(index_responses(responses)))
    complete_pages = join_lookup(
        deduplicated_pages,
        materialize(find_fetch_ends(deduplicated_pages)),
        FETCH_KEY,
        "inner",
    )
    return complete_pages.filter(F.col("page_offset") <= F.col("end_offset"))


def explode_page_records(responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per record in ``pages``: the page columns, a 1-based ``record_no`` and the raw ``object_value``."""
    bodies = repartition_small_scan(
        responses.select("page_id", "body"), "page_id"
    ).join(broadcast_if_small(pages), "page_id")
    json_objects = split_objects(F.col("body"))
    records = bodies.select(
        *pages.columns, F.posexplode(json_objects).alias("place", "object_value")
    )
    return records.withColumn("record_no", F.col("place") + 1).drop("place")
