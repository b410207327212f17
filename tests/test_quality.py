"""Test data quality checks, reconciliations and lookups on small tables with hand-computed results."""

from datetime import timedelta

import pytest

from tests.support import (
    NOON,
    make_couriers,
    make_delivery_record,
    make_fact,
    log_rows,
    collect_sorted_tuples,
    write_tables,
)
from waybill.plans.extracts import queries as extracts
from waybill.plans.quality import queries


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    statuses = [
        ("o1", "CLOSED"),
        ("o1", "OPEN"),
        ("o2", "CLOSED"),
        ("o3", "closed"),
        ("o5", "CLOSED"),
        ("o9", None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("quality"),
        dm_couriers=make_couriers("c1", "idle"),
        fct_deliveries=[
            make_fact(1),
            make_fact(2),
            make_fact(3, "ghost"),
            make_fact(4),
            make_fact(5),
        ],
        flat_deliveries=[
            *(
                make_fact(1),
                make_fact(1),
                make_fact(2),
                make_fact(2, rate=5.4),
                make_fact(3, "ghost", tip_sum=None),
            ),
            *(
                make_fact(7, "C1", rate=0.5),
                make_fact(8, None, delivery_id=None, rate=float("nan")),
            ),
        ],
        dm_restaurants=[{"id": 1}],
        dm_orders=[
            {
                "id": order_id,
                "order_key": key,
                "order_status": status,
                "restaurant_id": 1 + order_id % 2,
            }
            for order_id, (key, status) in enumerate(statuses)
        ],
        fct_product_sales=[
            {"order_id": order_id, "total_sum": total}
            for order_id, total in [
                (0, 400),
                (1, 300),
                (1, 300),
                (2, "999.99999"),
                (4, None),
                (77, 1),
                (None, 1),
            ]
        ],
        raw_couriers=log_rows({"_id": "late", "name": "L"}, {"_id": "ghost"}),
        raw_deliveries=log_rows(
            *(
                make_delivery_record(),
                make_delivery_record("d2", "late"),
                make_delivery_record("d2", "late", rate=0),
            ),
            *(make_delivery_record(5, "ghost"), make_delivery_record("d3", 7)),
        ),
    )


def test_delivery_reconciles_only_if_all_flat_rows_match(spark, folder):
    findings = collect_sorted_tuples(
        queries.reconcile_flat_with_facts(spark, folder),
        "finding",
        "deliveries",
        "flat_rows",
    )
    assert findings == [
        ("differs", 2, 3),
        ("equal", 1, 2),
        ("only_fact", 2, 0),
        ("only_flat", 1, 1),
    ]


def test_order_reconciliation_reports_first_applicable_finding(spark, folder):
    findings_df = queries.reconcile_orders_with_deliveries(spark, folder)
    assert collect_sorted_tuples(
        findings_df, "order_key", "order_rows", "deliveries", "finding"
    ) == [
        ("o1", 2, 1, "ok"),
        ("o2", 1, 1, "amount_differs"),
        ("o3", 1, 1, "not_closed"),
        ("o4", 0, 1, "no_order"),
        ("o5", 1, 1, "no_amount"),
        ("o9", 1, 0, "no_delivery"),
    ]


def test_counts_null_and_orphaned_foreign_keys(spark, folder):
    assert collect_sorted_tuples(queries.check_references(spark, folder)) == [
        ("dm_orders.restaurant_id", 6, 0, 3, 1),
        ("dm_orders.timestamp_id", 6, 6, 0, 0),
        ("fct_deliveries.courier_id", 5, 0, 1, 1),
        ("fct_product_sales.order_id", 7, 1, 1, 1),
        ("flat_deliveries.courier_id", 7, 1, 2, 2),
    ]


def test_unique_key_check_distinguishes_exact_duplicates_from_conflicts(spark, folder):
    assert collect_sorted_tuples(queries.check_unique_keys(spark, folder)) == [
        ("dm_orders.order_key", "o1", 2, 2),
        ("flat_deliveries.delivery_id", "d1", 2, 1),
        ("flat_deliveries.delivery_id", "d2", 2, 2),
    ]


def test_lists_all_constraint_violations_in_order(spark, folder):
    assert collect_sorted_tuples(
        queries.check_delivery_constraints(spark, folder), "order_id", "violations"
    ) == [
        ("o3", "tip_sum_null"),
        ("o7", "rate_not_positive"),
        ("o8", "delivery_id_null,courier_id_null,rate_not_positive"),
    ]


def test_legacy_ledger_counts_identical_unknown_courier_rows_as_one_violation(
    spark, tmp_path
):
    facts = [
        make_fact(1),
        make_fact(2, "c2"),
        make_fact(3, "ghost"),
        make_fact(4, "shade"),
        make_fact(5, None),
    ]
    input_dir = write_tables(
        tmp_path, fct_deliveries=facts, dm_couriers=make_couriers("c1", "c2", "c2")
    )
    assert collect_sorted_tuples(
        queries.check_ledger_constraints(spark, input_dir).filter("violating_rows > 0")
    ) == [
        ("as_coded", "not_null:courier_id", 3, 1),
        ("as_coded", "not_null:courier_name", 3, 1),
        ("monthly", "not_null:courier_id", 6, 1),
        ("monthly", "not_null:courier_name", 6, 3),
        ("monthly", "unique_key", 6, 2),
    ]


def test_empty_ledgers_report_zero_counts_for_every_rule(spark, tmp_path):
    counts_df = queries.check_ledger_constraints(spark, write_tables(tmp_path))
    assert (
        collect_sorted_tuples(counts_df, "checked_rows", "violating_rows")
        == [(0, 0)] * 42
    )


def test_unknown_courier_report_includes_invalid_rows(spark, folder):
    assert collect_sorted_tuples(queries.unknown_courier_report(spark, folder)) == [
        ("ghost", 1, 0, 4, NOON + timedelta(minutes=4), False),
        ("late", 2, 1, 2, NOON + timedelta(minutes=2), True),
    ]


def test_lookups_return_one_row_per_matched_key(spark, folder):
    deliveries = collect_sorted_tuples(
        extracts.lookup_deliveries(spark, folder), "delivery_id", "rate", "courier_name"
    )
    assert deliveries == [("d1", 5, "C1"), ("d2", 5, "C1"), ("d3", 5, None)]
    assert collect_sorted_tuples(
        extracts.lookup_couriers(spark, folder), "courier_id"
    ) == [("c1",)]
