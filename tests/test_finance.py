"""Tests for the finance reports, using small datasets with hand-computed expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    FAR_FUTURE,
    make_couriers,
    make_fact,
    collect_sorted_tuples,
    write_tables,
)
from waybill.plans.finance import queries
from waybill.plans.period import AS_OF

DECEMBER = datetime(2023, 12, 31, 23, 59, 59, 999999)
JANUARY = datetime(2024, 1, 1)

# December: courier a's average rating is exactly 4.5 (8%, minimum 175) and b's exactly 4.9 (10%, minimum 200).
# January: a and c (missing from dm_couriers) both average 3 (5%, minimum 100).
FACTS = [
    make_fact(1, "a", DECEMBER, rate=4, order_sum=5000, order_id="twice"),
    make_fact(2, "a", DECEMBER, rate=5, order_sum="2187.5", tip_sum=100),
    make_fact(3, "a", JANUARY, rate=3, order_sum=-100, order_id="twice"),
    make_fact(4, "c", JANUARY, rate=3, order_sum=1000),
    *(make_fact(10 + i, "b", DECEMBER, rate=5 if i else 4) for i in range(9)),
    make_fact(19, "b", DECEMBER, order_id="twice"),
]

DATES_BY_ID = {
    1: date(2023, 12, 30),
    2: date(2023, 12, 31),
    3: date(2024, 1, 5),
    4: date(2024, 1, 6),
}


def make_order(
    order_id: int,
    restaurant_id: int,
    timestamp_id: int,
    status: str = "CLOSED",
    key: str | None = None,
) -> dict:
    return {
        "id": order_id,
        "order_key": key,
        "restaurant_id": restaurant_id,
        "timestamp_id": timestamp_id,
        "order_status": status,
    }


def make_order_line(
    order_id: int | None, total_sum: object, bonus_payment: int = 0
) -> dict:
    return {
        "order_id": order_id,
        "total_sum": total_sum,
        "bonus_payment": bonus_payment,
        "bonus_grant": 0,
    }


SALES_TABLES = {
    "dm_restaurants": [
        {"id": 1, "active_to": FAR_FUTURE},
        {"id": 2, "active_to": AS_OF},
    ],
    "dm_timestamps": [
        {"id": timestamp_id, "order_date": day}
        for timestamp_id, day in DATES_BY_ID.items()
    ],
    "dm_orders": [
        *(
            make_order(timestamp_id, 1, timestamp_id, key="twice")
            for timestamp_id in DATES_BY_ID
        ),
        *(
            make_order(5, 2, 1, key="twice"),
            make_order(6, 1, 1, "closed", key="o2"),
            make_order(7, 9, 1),
            make_order(8, 1, 9),
        ),
    ],
    # Restaurant 1's daily settlement amounts are 75, -25, 15 and 30.
    "fct_product_sales": [
        *(
            make_order_line(1, 50),
            make_order_line(1, 50),
            make_order_line(2, 100, 100),
            make_order_line(3, 20),
            make_order_line(4, 40),
        ),
        *(
            make_order_line(5, 5),
            make_order_line(6, 6),
            make_order_line(7, 7),
            make_order_line(8, None),
            make_order_line(None, 1),
            make_order_line(99, 2),
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "fct_deliveries": FACTS,
        "dm_couriers": make_couriers("a", "b"),
        **SALES_TABLES,
    }
    return write_tables(tmp_path_factory.mktemp("finance"), **tables)


def test_payouts_at_tier_minimum_and_month_boundaries(spark, folder):
    payouts_df = queries.delivery_payouts(spark, folder).filter(
        "delivery_id IN ('d1', 'd2', 'd3', 'd19')"
    )
    assert collect_sorted_tuples(
        payouts_df, "delivery_id", "settlement_month", "tier", "payout", "at_minimum"
    ) == [
        ("d1", 12, 3, 400, False),
        ("d19", 12, 4, 200, True),
        ("d2", 12, 3, 175, False),
        ("d3", 1, 1, 100, True),
    ]


def test_ledger_rule_gap_compares_monthly_and_legacy_formulas(spark, folder):
    # Courier a's all-time average is 4, so the legacy formula pays (7087.5 * 0.07 + 100) * 0.95 in both months.
    assert collect_sorted_tuples(queries.ledger_rule_gap(spark, folder)) == [
        ("a", 2, 770, Decimal("1132.6375"), Decimal("362.6375")),
        ("b", 1, 2000, None, None),
    ]


def test_minimum_payout_cost(spark, folder):
    assert collect_sorted_tuples(queries.minimum_payout_cost(spark, folder)) == [
        (2023, 12, 3, 1, 2, 0, 575, 0),
        (2023, 12, 4, 1, 10, 10, 2000, 1000),
        (2024, 1, 1, 2, 2, 2, 200, 155),
    ]


def test_orders_paid_twice_breaks_first_delivery_ties_by_lowest_id(spark, folder):
    assert collect_sorted_tuples(queries.orders_paid_twice(spark, folder)) == [
        ("twice", 3, 2, "d1", 700, 300)
    ]


def test_tier_transitions_cross_year_boundary(spark, folder):
    assert collect_sorted_tuples(queries.courier_tier_transitions(spark, folder)) == [
        (2023, 12, 0, 3, 1),
        (2023, 12, 0, 4, 1),
        (2024, 1, 0, 1, 1),
        (2024, 1, 3, 1, 1),
        (2024, 1, 4, 0, 1),
    ]


def test_top_couriers_breaks_ties_by_id_and_computes_share_of_monthly_total(
    spark, folder
):
    assert collect_sorted_tuples(
        queries.top_couriers_monthly(spark, folder, places=1)
    ) == [
        (2023, 12, 1, "b", "B", 10, 2000, 2000 / 2670),
        (2024, 1, 1, "a", "A", 1, 100, 0.5),
    ]


def test_margins_are_attributed_to_latest_order_row(spark, folder):
    assert collect_sorted_tuples(queries.restaurant_margin_monthly(spark, folder)) == [
        (None, 2023, 12, 9, 9000, 2250, 1800, 450),
        (None, 2024, 1, 1, 1000, 250, 100, 150),
        (
            1,
            2023,
            12,
            1,
            Decimal("2187.5"),
            Decimal("546.875"),
            175,
            Decimal("371.875"),
        ),
        (2, 2023, 12, 2, 6000, 1500, 600, 900),
        (2, 2024, 1, 1, -100, -25, 100, -125),
    ]


def test_settlement_exclusions_assigns_first_matching_reason(spark, folder):
    assert collect_sorted_tuples(queries.settlement_exclusions(spark, folder)) == [
        ("no_order", None, 2, 1, 3),
        ("no_restaurant", 9, 1, 1, 7),
        ("no_timestamp", 1, 1, 1, None),
        ("not_closed", 1, 1, 1, 6),
        ("restaurant_expired", 2, 1, 1, 5),
        ("settled", 1, 5, 4, 260),
    ]


def test_settlement_rollup(spark, folder):
    december = (date(2023, 12, 1), 2, 200, 50, 50)
    january = (date(2024, 1, 1), 2, 60, 15, 45)
    assert collect_sorted_tuples(queries.settlement_rollup(spark, folder)) == [
        ("month", None, *december),
        ("month", None, *january),
        ("restaurant", 1, None, 4, 260, 65, 95),
        ("restaurant_month", 1, *december),
        ("restaurant_month", 1, *january),
        ("total", None, None, 4, 260, 65, 95),
    ]


def test_carried_forward_debt_is_deducted_before_payout(spark, folder):
    daily_rows = collect_sorted_tuples(
        queries.restaurant_payout_carry_forward(spark, folder)
    )
    assert [row[2:] for row in daily_rows] == [
        (75, 0, 75, 0),
        (-25, 0, 0, 25),
        (15, 25, 0, 10),
        (30, 10, 20, 0),
    ]


def test_decimal_overflow_in_total_is_logged(spark, tmp_path, caplog):
    overflow_folder = write_tables(
        tmp_path,
        **SALES_TABLES | {"fct_product_sales": [make_order_line(1, 9 * 10**13)] * 2}
    )
    assert collect_sorted_tuples(
        queries.restaurant_payout_carry_forward(spark, overflow_folder), "payable"
    ) == [(0,)]
    assert "too large for its column, such as restaurant 1 on 2023-12-30" in caplog.text
