"""Tests for reading the feed service. The service is stubbed, so no server is required."""

import io
import json
import urllib.error
import urllib.request
from datetime import date, datetime
from urllib.parse import unquote

import pytest

from tests.support import (
    NOON,
    frame,
    write_feed_pages,
    make_response,
    collect_sorted_tuples,
)
from waybill.plans.staging import fetching, landing
from waybill.sources.feed_client import (
    HttpService,
    PagingConfig,
    FeedSelection,
    read_lane,
)
from waybill.sources.feed_source import PagedFeedSource
from waybill.sources.warehouse import Warehouse
from waybill.tables import FEED_PAGES, RAW_COURIERS

COURIER_SELECTION = FeedSelection("couriers")


def make_feed_service(
    size: int, max_page_size: int = 50, down_at: tuple[int, ...] = ()
):
    def service(selection, offset, limit):
        if offset in down_at:
            return 503, "[]"
        return 200, json.dumps(
            [
                {"_id": str(key)}
                for key in range(size)[offset:][: min(limit, max_page_size)]
            ]
        )

    return service


def read_all_pages(service, lanes: int = 1):
    paging = PagingConfig(lanes=lanes, first_wait_seconds=0)
    return [
        response
        for lane in range(lanes)
        for response in read_lane(service, paging, COURIER_SELECTION, lane)
    ]


@pytest.mark.parametrize(
    ("size", "requests"), [(0, 1), (49, 2), (50, 2), (51, 3), (120, 4)]
)
def test_single_lane_paginates_until_first_empty_page(size, requests):
    assert len(read_all_pages(make_feed_service(size))) == requests


@pytest.mark.parametrize("size", [0, 49, 50, 51, 120, 1000])
@pytest.mark.parametrize("lanes", [1, 3, 8])
@pytest.mark.parametrize("longest_page", [50, 17])
def test_lanes_read_every_record_once(size, lanes, longest_page):
    responses = read_all_pages(make_feed_service(size, longest_page), lanes)
    assert sorted(
        int(record["_id"])
        for response in responses
        for record in json.loads(response.body)
    ) == list(range(size))
    assert (
        min(
            response.page_offset for response in responses if response.record_count == 0
        )
        == size
    )


def test_transient_failures_are_retried_and_do_not_end_pagination():
    # Simulated failures: no response, a 429 whose body looks like an empty page, and a truncated body.
    responses = iter(
        [(None, None), (429, "[]"), (200, '[{"_id": '), (200, "[{}]"), (200, "[]")]
    )
    assert [
        response.record_count for response in read_all_pages(lambda *_: next(responses))
    ] == [None, None, None, 1, 0]


@pytest.mark.parametrize(("status", "requests"), [(503, 4), (403, 1)])
def test_lane_stops_after_max_attempts_or_non_retryable_error(status, requests):
    assert [
        response.record_count for response in read_all_pages(lambda *_: (status, "no"))
    ] == [None] * requests


def test_http_service_sends_params_and_headers_and_returns_errors_as_responses(
    monkeypatch,
):
    # Dummy API key, not a real credential.
    service = HttpService(
        "https://feeds.invalid/v1/", headers={"Authorization": "made-up-key"}
    )
    requests = []
    failures = iter(
        [
            urllib.error.HTTPError("", 429, "", None, io.BytesIO(b"slow down")),
            TimeoutError(),
        ]
    )

    def failing_urlopen(request, timeout):
        requests.append(request)
        raise next(failures)

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    selection = fetching.build_range_selection(date(2024, 6, 3), date(2024, 6, 16))
    assert [service(selection, 100, 50), service(selection, 100, 50)] == [
        (429, "slow down"),
        (None, None),
    ]
    assert unquote(requests[0].full_url) == (
        "https://feeds.invalid/v1/deliveries?sort_field=id&sort_direction=asc&limit=50&offset=100"
        "&from=2024-06-03+00:00:00&to=2024-06-17+00:00:00"
    )
    assert requests[0].get_header("Authorization") == "made-up-key"
    assert "made-up-key" not in repr(service)


def test_find_unread_spans_returns_gaps_and_open_ended_ranges(spark):
    two_records = [{}, {}]
    pages = [
        make_response(1, 2, two_records),
        make_response(2, 3, two_records),
        make_response(3, 9, []),
        make_response(4, 30, []),
    ]
    pages += [
        make_response(5, 0, two_records, fetch_id=2),
        make_response(6, 0, [], fetch_id=2),
        make_response(7, 0, None, fetch_id=3),
    ]
    spans_df = fetching.find_unread_spans(frame(spark, FEED_PAGES, pages))
    actual = collect_sorted_tuples(spans_df, "fetch_id", "start_offset", "stop_offset")
    assert actual == [(1, 0, 2), (1, 5, 9), (2, 2, None), (3, 0, None)]


def test_resume_fetches_only_missing_pages(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    paging = PagingConfig(lanes=2, attempts=2, first_wait_seconds=0)

    def collect_audit_rows():
        columns = (
            "failed_responses",
            "repeated_pages",
            "is_complete",
            "record_count",
            "missing_pages",
        )
        return collect_sorted_tuples(
            fetching.audit_fetches(warehouse.read(FEED_PAGES)), *columns
        )

    fetching.fetch_feeds(
        warehouse,
        make_feed_service(420, down_at=(50, 200)),
        [COURIER_SELECTION],
        NOON,
        paging,
    )
    assert collect_audit_rows() == [(4, 0, False, 0, 2)]

    version = warehouse.snapshot().version
    fetching.resume_fetches(
        warehouse, make_feed_service(420), datetime(2030, 1, 1), NOON, paging
    )
    assert (
        fetching.resume_fetches(
            warehouse,
            make_feed_service(420),
            datetime(2030, 1, 1),
            datetime(2030, 1, 2),
            paging,
        )
        == 1
    )
    assert warehouse.snapshot().version == version

    fetching.resume_fetches(warehouse, make_feed_service(420), NOON, NOON, paging)
    assert collect_audit_rows() == [(4, 0, True, 420, 0)]
    landing.stage_feed(warehouse, landing.COURIER_FEED)
    raw_rows = collect_sorted_tuples(warehouse.read(RAW_COURIERS), "id", "object_value")
    assert raw_rows == [(key + 1, json.dumps({"_id": str(key)})) for key in range(420)]


def test_paged_feed_data_source(spark, tmp_path):
    spark.dataSource.register(PagedFeedSource)
    url = write_feed_pages(
        tmp_path, COURIER_SELECTION, [{"_id": str(key)} for key in range(120)]
    )

    def read_page_sizes(**options):
        reader = spark.read.format("paged_feed").options(
            url=url, lanes=3, firstWaitSeconds=0, **options
        )
        return [
            (offset, len(json.loads(body)))
            for offset, body in sorted(reader.load().collect())
        ]

    assert read_page_sizes(feed="couriers") == [(0, 50), (50, 50), (100, 20)]
    assert read_page_sizes(feed="couriers", maxPages=1) == [(0, 50)]
    with pytest.raises(Exception, match="Feed menus gave no page"):
        read_page_sizes(feed="menus")
