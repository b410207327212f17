"""Edge-case tests for the exact activity reports, with hand-computed expected values."""

from datetime import timedelta

import pytest

from tests.support import NOON, make_fact, collect_sorted_tuples, write_tables
from waybill.plans.activity import queries

TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def test_courier_totals_are_added_to_every_delivery_row(spark, tmp_path):
    facts = [
        make_fact(1, rate=4, tip_sum=7),
        make_fact(2, order_sum=500),
        make_fact(3, "c2", rate=1),
    ]
    totals = collect_sorted_tuples(
        queries.courier_totals_per_delivery(
            spark, write_tables(tmp_path, fct_deliveries=facts)
        )
    )
    assert [row[3:] for row in totals] == [
        (2, 1500, 4.5, 7),
        (2, 1500, 4.5, 7),
        (1, 1000, 1.0, 0),
    ]


def test_rolling_window_excludes_ratings_exactly_30_days_old(spark, tmp_path):
    boundary_ts = NOON + 30 * DAY
    facts = [
        make_fact(1, rate=1),
        make_fact(2, order_ts=boundary_ts - TICK, rate=4),
        *(make_fact(n, order_ts=boundary_ts) for n in range(30, 39)),
    ]
    ratings = collect_sorted_tuples(
        queries.courier_rolling_rating(
            spark, write_tables(tmp_path, fct_deliveries=facts)
        )
    )
    assert [row[3:] for row in ratings] == [
        (1, 1.0, 1),
        (2, 2.5, 1),
        *[(10, 4.9, 4)] * 9,
    ]


def test_tied_timestamps_get_the_same_rolling_rating_across_partitions(spark, tmp_path):
    facts = [
        make_fact(n, order_ts=NOON + n % 3 * 20 * DAY, rate=3 + n % 3)
        for n in range(900)
    ]
    ratings_df = queries.courier_rolling_rating(
        spark, write_tables(tmp_path, fct_deliveries=facts)
    )
    assert collect_sorted_tuples(
        ratings_df.groupBy("period_deliveries", "rolling_rate").count()
    ) == [
        (300, 3.0, 300),
        (600, 3.5, 300),
        (600, 4.5, 300),
    ]


def test_gap_of_exactly_60_minutes_does_not_split_shift(spark, tmp_path):
    next_shift_start = NOON + 480 * MINUTE + TICK
    facts = [
        make_fact(1, delivery_ts=NOON + 300 * MINUTE, tip_sum=5),
        make_fact(2, order_ts=NOON + 120 * MINUTE),
        make_fact(3, order_ts=NOON + 360 * MINUTE, delivery_ts=NOON),
        make_fact(4, order_ts=NOON + 420 * MINUTE, delivery_ts=NOON),
        make_fact(5, order_ts=next_shift_start),
    ]
    assert collect_sorted_tuples(
        queries.courier_shifts(spark, write_tables(tmp_path, fct_deliveries=facts))
    ) == [
        ("c1", NOON, NOON + 420 * MINUTE, 4, 4000, 5),
        ("c1", next_shift_start, next_shift_start + 30 * MINUTE, 1, 1000, 0),
    ]


@pytest.mark.parametrize("longest_break", [0 * MINUTE, 7 * MINUTE, 60 * MINUTE])
def test_shift_gap_threshold_is_exact_for_every_start_minute(
    spark, tmp_path, longest_break
):
    gaps = {"kept": longest_break, "split": longest_break + TICK}
    facts = [
        make_fact(minute, f"{name} {minute}", NOON + minute * MINUTE + delay)
        for minute in range(120)
        for name, gap in gaps.items()
        for delay in (0 * MINUTE, 30 * MINUTE + gap)
    ]
    shifts_df = queries.courier_shifts(
        spark, write_tables(tmp_path, fct_deliveries=facts), longest_break=longest_break
    )
    assert [
        count
        for _, count in collect_sorted_tuples(shifts_df, "courier_id", "deliveries")
    ] == [2] * 120 + [1] * 240


def test_shifts_include_duplicate_rows_and_rows_with_nulls(spark, tmp_path):
    start_ts = NOON + 45 * MINUTE
    end_ts = NOON + 75 * MINUTE
    facts = [
        *[make_fact(1, order_ts=start_ts, tip_sum=5)] * 2,
        make_fact(2, order_ts=start_ts, delivery_ts=None, order_sum=None),
        {**make_fact(3, "c2", start_ts), "order_ts": None},
        {"id": 4, "courier_id": "c2"},
        make_fact(5, None, start_ts, tip_sum=None),
    ]
    assert collect_sorted_tuples(
        queries.courier_shifts(spark, write_tables(tmp_path, fct_deliveries=facts))
    ) == [
        (None, start_ts, end_ts, 1, 1000, None),
        ("c1", start_ts, end_ts, 3, 2000, 10),
        ("c2", None, end_ts, 2, 1000, 0),
    ]
    assert queries.courier_shifts(spark, write_tables(tmp_path / "empty")).isEmpty()


def test_back_to_back_deliveries_do_not_count_as_overlapping(spark, tmp_path):
    starts = [NOON, NOON + 30 * MINUTE, NOON + 60 * MINUTE - TICK, NOON + 70 * MINUTE]
    facts = [
        *(make_fact(n, order_ts=start) for n, start in enumerate(starts)),
        make_fact(9, delivery_ts=NOON),
    ]
    assert collect_sorted_tuples(
        queries.courier_peak_load(spark, write_tables(tmp_path, fct_deliveries=facts))
    ) == [("c1", 4, 2, starts[2])]


def test_percentiles_use_nearest_rank_rounded_up(spark, tmp_path):
    facts = [make_fact(n, delivery_ts=NOON + n * MINUTE - TICK) for n in range(11)]
    assert collect_sorted_tuples(
        queries.delivery_time_percentiles(
            spark, write_tables(tmp_path, fct_deliveries=facts)
        )
    ) == [("c1", 2024, 6, 10, 299, 539, 599)]
