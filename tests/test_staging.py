"""Test page validation, record ingestion and the write semantics of the flat staging tables."""

import json
from datetime import date, datetime

from tests.support import (
    NOON,
    make_delivery_record,
    make_fact,
    frame,
    log_rows,
    make_response,
    collect_sorted_tuples,
    make_warehouse,
)
from waybill.plans.staging import flat, landing
from waybill.plans.staging.landing import DELIVERY_FEED
from waybill.sources.pages import (
    select_complete_pages,
    index_responses,
    explode_page_records,
)
from waybill.sources.warehouse import Warehouse
from waybill.tables import FEED_PAGES, FLAT_COURIERS, FLAT_DELIVERIES, RAW_DELIVERIES


def make_delivery_records(*delivery_ids: str) -> list[dict]:
    return [{"delivery_id": delivery_id} for delivery_id in delivery_ids]


def collect_landed_records(warehouse):
    return collect_sorted_tuples(
        landing.read_ingested_records(warehouse.snapshot(), DELIVERY_FEED),
        "id",
        "delivery_id",
    )


def land_and_collect(warehouse, *responses):
    with warehouse.transaction() as tx:
        landing.ingest_pages(
            tx, DELIVERY_FEED, frame(warehouse.spark, FEED_PAGES, list(responses))
        )
    return collect_landed_records(warehouse)


def test_page_is_valid_only_if_body_is_array_of_objects(spark):
    valid_bodies = {
        "[]": 0,
        " [ ] ": 0,
        "[{}]": 1,
        '[{"a": 1, "a": [2]}, {"b": "]"}]': 2,
    }
    # Synthetic malformed responses.
    invalid_bodies = [
        "",
        "{}",
        "null",
        "[1]",
        '[""]',
        "[null]",
        "[[]]",
        '[{}, "{}"]',
        "[{},]",
        "[{}",
        "[{}] x",
        "[],[]",
    ]
    invalid_bodies += [
        "[{'a': 1}]",
        '[{"a": NaN}]',
        "[]]",
        '[{}],[{"end": "~e"}]] x',
        None,
    ]
    expected = {**valid_bodies, **dict.fromkeys(invalid_bodies)}
    responses_df = frame(
        spark,
        FEED_PAGES,
        [make_response(i, 0, body) for i, body in enumerate(expected)],
    )
    assert collect_sorted_tuples(
        index_responses(responses_df), "page_id", "record_count"
    ) == list(enumerate(expected.values()))


def test_records_are_ingested_verbatim(spark):
    records = [
        '{"sum": 99999999999999.99999,  "rate":5.0}',
        '{"a": "} \\" {\\\\", "b": [{"c": {}}], "d": "\\u0416🚲"}',
    ]
    nested_record = '{"a": ' * 40 + "1" + "}" * 40
    high_precision_record = '{"sum": 12345678901234.56789}'
    long_record = json.dumps({"address": '\\"' * 200_000})
    bodies = [
        "[\n" + " ,\n".join([*records, long_record]) + "]",
        f"[{high_precision_record}, {nested_record}, {{}}]",
        "[]",
    ]
    responses_df = frame(
        spark, FEED_PAGES, [make_response(i, i, body) for i, body in enumerate(bodies)]
    )
    exploded_df = explode_page_records(
        responses_df, select_complete_pages(responses_df)
    )
    actual = [
        row[2]
        for row in collect_sorted_tuples(
            exploded_df, "page_id", "record_no", "object_value"
        )
    ]
    assert actual == [*records, long_record, high_precision_record, nested_record, "{}"]


def test_fetch_is_ingested_exactly_once_after_it_completes(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    first_page = make_response(1, 0, make_delivery_records("a", "b"))
    rate_limited_page = make_response(2, 2, [], http_status=429)
    assert land_and_collect(warehouse, first_page, rate_limited_page) == []

    retried_page = make_response(3, 0, make_delivery_records("other"))
    end_page = make_response(4, 3, [])
    assert land_and_collect(warehouse, first_page, retried_page, end_page) == [
        (1, "a"),
        (2, "b"),
    ]
    assert land_and_collect(
        warehouse,
        end_page,
        make_response(5, 2, make_delivery_records("gap")),
        make_response(6, 9, make_delivery_records("beyond")),
    )[2:] == [(3, "gap")]


def test_late_end_page_at_lower_offset_retracts_pages_without_reusing_ids(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    land_and_collect(
        warehouse,
        make_response(1, 0, make_delivery_records("a")),
        make_response(2, 5, make_delivery_records("b")),
        make_response(3, 6, []),
    )
    assert land_and_collect(warehouse, make_response(4, 1, [])) == [(1, "a")]
    next_fetch = make_response(
        5, 0, make_delivery_records("c"), fetch_id=2
    ), make_response(6, 1, [], fetch_id=2)
    assert land_and_collect(warehouse, *next_fetch) == [(1, "a"), (3, "c")]


def test_staging_preserves_existing_rows_and_ingests_only_new_pages(spark, tmp_path):
    existing_rows = log_rows("kept as it is", first_id=70)
    pages = [
        make_response(1, 0, make_delivery_records("a")),
        make_response(2, 1, []),
        make_response(3, 0, make_delivery_records("b"), fetch_id=2),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, feed_pages=pages, raw_deliveries=existing_rows
    )
    assert landing.stage_feeds(warehouse) == {"raw_couriers": 0, "raw_deliveries": 1}
    assert landing.stage_feeds(warehouse) == {"raw_couriers": 0, "raw_deliveries": 0}

    with warehouse.transaction() as tx:
        tx.append(
            FEED_PAGES, frame(spark, FEED_PAGES, [make_response(4, 1, [], fetch_id=2)])
        )
    landing.stage_feeds(warehouse)
    assert collect_landed_records(warehouse) == [(71, "a"), (72, "b")]
    assert collect_sorted_tuples(warehouse.read(RAW_DELIVERIES))[0] == tuple(
        existing_rows[0].values()
    )


def test_flat_couriers_are_overwritten_only_by_complete_fetch(spark, tmp_path):
    page = make_response(
        1, 0, [{"_id": "b", "name": "B"}, {"_id": 5}], feed_name="couriers"
    )
    warehouse = make_warehouse(spark, tmp_path, feed_pages=[page])
    with warehouse.transaction() as tx:
        tx.replace(
            FLAT_COURIERS,
            frame(spark, FLAT_COURIERS, [{"courier_id": "a", "courier_name": "A"}]),
        )
    assert not flat.refresh_couriers(warehouse)
    assert collect_sorted_tuples(warehouse.read(FLAT_COURIERS)) == [("a", "A")]

    with warehouse.transaction() as tx:
        tx.append(
            FEED_PAGES,
            frame(spark, FEED_PAGES, [make_response(2, 2, [], feed_name="couriers")]),
        )
    assert flat.refresh_couriers(warehouse)
    assert collect_sorted_tuples(warehouse.read(FLAT_COURIERS)) == [
        (None, None),
        ("b", "B"),
    ]


def test_date_range_reload_clears_days_missing_from_feed(spark, tmp_path):
    timestamps = [
        datetime(2024, 6, 1),
        datetime(2024, 6, 2),
        datetime(2024, 6, 3, 23, 59, 59, 500000),
        datetime(2024, 6, 4),
    ]
    existing_rows = [
        make_fact(i, order_ts=ts) for i, ts in enumerate(timestamps, start=1)
    ] + [{"delivery_id": "undated"}]
    warehouse = make_warehouse(spark, tmp_path, flat_deliveries=existing_rows)
    records = [
        make_delivery_record("new", order_ts="2024-06-02 08:00:00"),
        make_delivery_record("outside"),
    ]
    pages = [
        make_response(1, 0, records, to_ts=NOON),
        make_response(2, 2, [], to_ts=NOON),
    ]

    def reload(responses):
        flat.reload_deliveries(
            warehouse,
            frame(spark, FEED_PAGES, responses),
            date(2024, 6, 2),
            date(2024, 6, 3),
        )
        return [
            delivery_id
            for (delivery_id,) in collect_sorted_tuples(
                warehouse.read(FLAT_DELIVERIES), "delivery_id"
            )
        ]

    assert reload(pages[:1]) == ["d1", "d2", "d3", "d4", "undated"]
    assert reload(pages) == reload(pages) == ["d1", "d4", "new", "undated"]
