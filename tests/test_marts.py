"""Tests for the ledger and settlement marts: hand-computed results and write semantics."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    FAR_FUTURE,
    assert_df_equal,
    make_couriers,
    make_delivery_record,
    make_fact,
    frame,
    log_rows,
    collect_sorted_tuples,
    make_warehouse,
)
from waybill.functions.pay import STANDARD_PAY_RULES, PayTier
from waybill.plans.detail import loads
from waybill.plans.marts import refresh
from waybill.plans.marts.ledger import (
    aggregate_courier_months,
    legacy_ledger,
    monthly_ledger,
)
from waybill.plans.marts.running_ledger import RUNNING_LEDGER, refresh_running_ledger
from waybill.plans.marts.settlement import Sales, compute_daily_settlements
from waybill.session import materialize
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    LEDGER,
    LEDGER_COLUMNS,
    ORDERS,
    RESTAURANTS,
    SALE_LINES,
    SETTLEMENTS,
)

AS_OF = datetime(2024, 1, 1)

FACTS = [
    make_fact(1, "c1", datetime(2023, 6, 1, 10), rate=3, order_sum=1000, tip_sum=50),
    make_fact(2, "c1", datetime(2023, 6, 30, 23, 59, 59), rate=4, order_sum=3000),
    make_fact(3, "c1", datetime(2023, 7, 1), rate=5, order_sum=1000, tip_sum=100),
    make_fact(4, "c2", datetime(2023, 6, 5, 12), rate=4, order_sum=1000),
    make_fact(5, "c2", datetime(2023, 6, 5, 12), rate=5, order_sum=5000, tip_sum=200),
    make_fact(6, "c3", datetime(2023, 6, 7, 9), rate=1, order_sum=500),
    make_fact(7, "c4", datetime(2023, 6, 8, 9), rate=4, order_sum=2000, tip_sum=20),
    make_fact(8, "c5", datetime(2023, 6, 9, 9), rate=5, order_sum=3000),
]
KNOWN_COURIERS = make_couriers("c1", "c2", "c3", "c4", "c5", "c6")


def make_rows(table, *values: tuple) -> list[dict]:
    return [dict(zip(table.columns, row, strict=True)) for row in values]


SALES_TABLES = {
    "dm_restaurants": make_rows(
        RESTAURANTS,
        (1, "North", FAR_FUTURE),
        (2, "Old South", datetime(2023, 1, 1)),
        (3, "South", FAR_FUTURE),
    ),
    "dm_timestamps": [
        {"id": timestamp_id, "order_date": date(2023, 6, day)}
        for timestamp_id, day in ((10, 1), (11, 1), (12, 2))
    ],
    "dm_orders": make_rows(
        ORDERS,
        (100, None, 1, 10, "CLOSED"),
        (101, None, 1, 11, "CLOSED"),
        (102, None, 1, 10, "CANCELLED"),
        (103, None, 2, 10, "CLOSED"),
        (104, None, 3, 12, "CLOSED"),
        (105, None, 3, 12, "CLOSED"),
    ),
    "fct_product_sales": make_rows(
        SALE_LINES,
        (100, 600, 100, 30),
        (100, 400, 0, 20),
        (101, 200, 0, 10),
        (102, 999, 0, 0),
        (103, 500, 0, 0),
        (104, 100, 90, 0),
    ),
}


def build_ledger_df(spark, ledger_fn, facts, **options):
    return ledger_fn(
        frame(spark, DELIVERIES, facts),
        frame(spark, COURIERS, KNOWN_COURIERS),
        **options
    )


def make_rated_facts(five_star_count: int, four_star_count: int) -> list[dict]:
    return [
        make_fact(i, rate=rate, order_sum=3000)
        for i, rate in enumerate([5] * five_star_count + [4] * four_star_count)
    ]


def test_monthly_ledger(spark):
    assert collect_sorted_tuples(build_ledger_df(spark, monthly_ledger, FACTS)) == [
        ("c1", "C1", 2023, 6, 2, 4000, 3.5, 1000, 250, 50, 297.5),
        ("c1", "C1", 2023, 7, 1, 1000, 5.0, 250, 200, 100, 295),
        ("c2", "C2", 2023, 6, 2, 6000, 4.5, 1500, 575, 200, 765),
        ("c3", "C3", 2023, 6, 1, 500, 1.0, 125, 100, 0, 100),
        ("c4", "C4", 2023, 6, 1, 2000, 4.0, 500, 150, 20, 169),
        ("c5", "C5", 2023, 6, 1, 3000, 5.0, 750, 300, 0, 300),
    ]


def test_legacy_ledger(spark):
    assert collect_sorted_tuples(build_ledger_df(spark, legacy_ledger, FACTS)) == [
        ("c1", "C1", 2023, 6, 3, 5000, 4.0, 1250, 350, 150, 475),
        ("c1", "C1", 2023, 7, 3, 5000, 4.0, 1250, 350, 150, 475),
        ("c2", "C2", 2023, 6, 2, 6000, 4.5, 1500, 480, 200, 646),
        ("c3", "C3", 2023, 6, 1, 500, 1.0, 125, 100, 0, 95),
        ("c4", "C4", 2023, 6, 1, 2000, 4.0, 500, 140, 20, 152),
        ("c5", "C5", 2023, 6, 1, 3000, 5.0, 750, 300, 0, 285),
    ]


@pytest.mark.parametrize(
    ("fives", "fours", "shown", "monthly", "legacy"),
    [(9, 1, "4.9", 3000, None), (9, 11, "4.5", 4200, 4200), (7, 1, "4.9", 1920, 1920)],
)
def test_tier_uses_unrounded_average_rating(
    spark, fives, fours, shown, monthly, legacy
):
    for ledger_fn, expected_payout in (
        (monthly_ledger, monthly),
        (legacy_ledger, legacy),
    ):
        ledger_df = build_ledger_df(spark, ledger_fn, make_rated_facts(fives, fours))
        assert collect_sorted_tuples(ledger_df, "rate_avg", "courier_order_sum") == [
            (Decimal(shown), expected_payout)
        ]


def test_monthly_ledger_with_custom_pay_rules(spark):
    flat_rate_rules = replace(
        STANDARD_PAY_RULES,
        tiers=(PayTier(1, None, Decimal("0.125"), Decimal("130")),),
        transfer_fee=Decimal(0),
    )
    ledger_df = build_ledger_df(spark, monthly_ledger, FACTS[:2], rules=flat_rate_rules)
    assert collect_sorted_tuples(
        ledger_df, "courier_order_sum", "courier_reward_sum"
    ) == [(505, 555)]


@pytest.mark.parametrize(
    ("definition", "count"), [(monthly_ledger, 15), (legacy_ledger, 11)]
)
def test_preaggregated_months_give_same_ledger_with_nulls_and_duplicates(
    spark, no_broadcasts, definition, count
):
    identical_unmatched_facts = [
        make_fact(9, "ghost"),
        make_fact(10, "shade"),
        make_fact(11, None),
    ]
    fact_with_nulls = {"id": 12, "courier_id": "c5"}
    facts_df = frame(
        spark,
        DELIVERIES,
        [
            *FACTS,
            FACTS[0],
            *identical_unmatched_facts,
            make_fact(13, "other", rate=1),
            fact_with_nulls,
        ],
    )
    renamed_courier = {**KNOWN_COURIERS[1], "courier_name": "Other"}
    null_id_courier = {**KNOWN_COURIERS[2], "id": None}
    couriers_df = frame(
        spark,
        COURIERS,
        [
            *KNOWN_COURIERS,
            KNOWN_COURIERS[0],
            renamed_courier,
            null_id_courier,
            {"id": 99},
        ],
    )

    ledger_df = definition(
        facts_df,
        couriers_df,
        months=materialize(aggregate_courier_months(facts_df, couriers_df)),
    )
    assert_df_equal(ledger_df, definition(facts_df, couriers_df).toArrow())
    assert ledger_df.count() == count


def test_settlement_report(spark, tmp_path):
    report_df = compute_daily_settlements(
        Sales.read(make_warehouse(spark, tmp_path, **SALES_TABLES).read), AS_OF
    )
    assert collect_sorted_tuples(report_df) == [
        (1, "North", date(2023, 6, 1), 2, 1200, 100, 60, 300, 800),
        (3, "South", date(2023, 6, 2), 1, 100, 90, 0, 25, -15),
    ]


def test_settlement_upsert_preserves_existing_names_rows_and_untouched_partitions(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path, **SALES_TABLES)
    existing_rows = [
        {
            "restaurant_id": 1,
            "restaurant_name": "Former",
            "settlement_date": date(2023, 6, 1),
            "orders_total_sum": 5,
        },
        {
            "restaurant_id": 9,
            "restaurant_name": "Gone",
            "settlement_date": date(2023, 5, 1),
            "orders_total_sum": 7,
        },
    ]
    with warehouse.transaction() as tx:
        refresh.merge_settlements(tx, frame(spark, SETTLEMENTS, existing_rows))
    may_folders = [
        folder for folder in tx.folders(SETTLEMENTS) if folder.month == 202305
    ]

    for _ in range(2):
        refresh.refresh_marts(warehouse, AS_OF)
        merged_rows = collect_sorted_tuples(
            warehouse.read(SETTLEMENTS),
            "restaurant_id",
            "restaurant_name",
            "orders_total_sum",
        )
        assert merged_rows == [(1, "Former", 1200), (3, "South", 100), (9, "Gone", 7)]
    assert may_folders[0] in warehouse.snapshot().folders(SETTLEMENTS)


def test_rejected_ledger_leaves_both_marts_unchanged(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        fct_deliveries=make_rated_facts(9, 1),
        dm_couriers=KNOWN_COURIERS,
        **SALES_TABLES
    )

    result = refresh.refresh_marts(warehouse, AS_OF, legacy_ledger)
    assert result.violations == {
        "not_null:courier_order_sum": 1,
        "not_null:courier_reward_sum": 1,
    }
    assert warehouse.read(LEDGER).isEmpty() and warehouse.read(SETTLEMENTS).isEmpty()

    assert refresh.refresh_marts(warehouse, AS_OF).is_stored
    version = warehouse.snapshot().version
    assert not refresh.refresh_marts(warehouse, AS_OF, legacy_ledger).is_stored
    assert warehouse.snapshot().version == version
    assert collect_sorted_tuples(warehouse.read(LEDGER), "courier_order_sum") == [
        (3000,)
    ]


def test_ledger_with_duplicate_key_or_decimal_overflow_is_rejected(spark, tmp_path):
    overflow_facts = [make_fact(i, order_sum="90000000000000") for i in range(2)]
    warehouse = make_warehouse(
        spark, tmp_path, fct_deliveries=overflow_facts, dm_couriers=KNOWN_COURIERS
    )

    def build_duplicated_ledger(facts_df, couriers_df):
        return monthly_ledger(facts_df, couriers_df).union(
            monthly_ledger(facts_df, couriers_df)
        )

    result = refresh.refresh_marts(warehouse, AS_OF, build_duplicated_ledger)
    assert result.violations == {"not_null:orders_total_sum": 2, "unique_key": 2}


def test_interrupted_refresh_leaves_both_marts_unchanged(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        fct_deliveries=FACTS,
        dm_couriers=KNOWN_COURIERS,
        **SALES_TABLES
    )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "merge_settlements", raise_interrupted)
        refresh.refresh_marts(warehouse, AS_OF)
    assert warehouse.read(LEDGER).isEmpty()

    refresh.refresh_marts(warehouse, AS_OF)
    assert len(set(collect_sorted_tuples(warehouse.read(LEDGER), "id"))) == 6
    assert warehouse.read(SETTLEMENTS).count() == 2


def test_running_ledger_recomputes_only_affected_courier_months(spark, tmp_path):
    moved_delivery = make_delivery_record("d6", "c4", order_ts="2023-08-01 10:00:00")
    warehouse = make_warehouse(
        spark,
        tmp_path,
        fct_deliveries=FACTS,
        dm_couriers=KNOWN_COURIERS[:4],
        raw_couriers=log_rows({"_id": "c5", "name": "Late"}),
        raw_deliveries=log_rows(moved_delivery),
    )

    def refresh_and_snapshot():
        with warehouse.transaction() as tx:
            refresh_running_ledger(tx)
        return warehouse.snapshot()

    july_folders = [
        folder
        for folder in refresh_and_snapshot().folders(RUNNING_LEDGER)
        if folder.month == 202307
    ]
    loads.load_detail_store(warehouse)
    snapshot = refresh_and_snapshot()

    ledger_df = snapshot.read(RUNNING_LEDGER)
    assert_df_equal(
        ledger_df.select(LEDGER_COLUMNS),
        monthly_ledger(snapshot.read(DELIVERIES), snapshot.read(COURIERS)).toArrow(),
    )
    assert collect_sorted_tuples(
        ledger_df.filter("refresh_no > 0"), "courier_id", "settlement_month"
    ) == [("c4", 8), ("c5", 6)]
    assert july_folders[0] in snapshot.folders(RUNNING_LEDGER)
    assert refresh_and_snapshot().version == snapshot.version
