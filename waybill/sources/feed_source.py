"""A Spark data source that reads the paginated feed directly, without storing its responses first::

    spark.dataSource.register(PagedFeedSource)
    pages = spark.read.format("paged_feed").options(url=url, feed="deliveries", lanes=16).load()

Options: ``url`` and ``feed``; the bounds ``from`` and ``to``; ``sortField`` and ``sortDirection``; ``pageSize``,
``maxPages``, ``lanes``, ``attempts`` and ``firstWaitSeconds``; and ``secretHeaders``, a JSON object, named so
that Spark redacts it in plans and logs.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator, Mapping
from datetime import datetime

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from waybill.sources.feed_client import (
    HttpService,
    PagingConfig,
    FeedSelection,
    read_lane,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _LaneReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        bounds = [
            datetime.fromisoformat(options[name]) if name in options else None
            for name in ("from", "to")
        ]
        self.selection = FeedSelection(options["feed"], *bounds)
        self.service = HttpService(
            options["url"],
            headers=json.loads(options.get("secretHeaders", "{}")),
            sort_field=options.get("sortField", HttpService.sort_field),
            sort_direction=options.get("sortDirection", HttpService.sort_direction),
        )
        self.paging = PagingConfig(
            page_size=int(options.get("pageSize", PagingConfig.page_size)),
            lanes=int(options.get("lanes", PagingConfig.lanes)),
            attempts=int(options.get("attempts", PagingConfig.attempts)),
            first_wait_seconds=float(
                options.get("firstWaitSeconds", PagingConfig.first_wait_seconds)
            ),
        )
        self.stop = (
            int(options["maxPages"]) * self.paging.page_size
            if "maxPages" in options
            else None
        )

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(lane) for lane in range(self.paging.lanes)]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, str]]:
        response = None
        for response in read_lane(
            self.service, self.paging, self.selection, partition.value, stop=self.stop
        ):
            if response.record_count:
                yield response.page_offset, response.body
        if response is not None and response.record_count is None:
            feed_name = self.selection.feed_name
            raise ConnectionError(
                f"Feed {feed_name} gave no page at offset {response.page_offset} (status {response.http_status})"
            )


class PagedFeedSource(DataSource):
    """Reads one row per non-empty page, with one partition per lane. Raises if a request fails permanently."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return "page_offset bigint, body string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _LaneReader(self.options)
