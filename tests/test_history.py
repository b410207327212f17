"""Tests for the history reports, using small raw logs with hand-computed expected results."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests.support import (
    FAR_FUTURE,
    NOON,
    make_couriers,
    make_delivery_record,
    make_fact,
    log_rows,
    session_settings,
    collect_sorted_tuples,
    write_tables,
)
from waybill.plans.history import queries


def get_ingestion_time(log_id: int) -> datetime:
    return NOON + timedelta(minutes=log_id)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    deliveries = [
        make_delivery_record("d1"),
        repr(
            make_delivery_record("d1", address="only the address and the quotes differ")
        ),
        make_delivery_record("d1", "c2", sum=1200),
        make_delivery_record("d1", rate=0),
        make_delivery_record("d1"),
        make_delivery_record("d2", order_ts="2024-05-25 12:06:00"),
        make_delivery_record("d3", order_ts="2024-06-01 12:02:00"),
        make_delivery_record("d4", "c9", order_ts="2024-05-25 12:07:59.999999"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("history"),
        dm_couriers=make_couriers("c1"),
        raw_couriers=log_rows(
            *({"_id": "c1", "name": name} for name in ("C1", "C1 ", None, "C1"))
        ),
        raw_deliveries=log_rows(*deliveries),
        fct_deliveries=[make_fact(2, "c3", order_sum=50)],
    )


def test_reverting_to_previous_name_creates_new_version(spark, folder):
    assert collect_sorted_tuples(queries.courier_name_history(spark, folder)) == [
        ("c1", 1, "C1", NOON, get_ingestion_time(2), False),
        ("c1", 2, "C1 ", get_ingestion_time(2), get_ingestion_time(4), False),
        ("c1", 3, "C1", get_ingestion_time(4), FAR_FUTURE, True),
    ]


def test_name_version_is_valid_from_ingestion_time_inclusive(spark, folder):
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            queries.deliveries_with_name_at_order(spark, folder)
        )
    ] == [
        (1, "C1", "C1"),
        (None, None, "C1"),
        (2, "C1 ", "C1"),
        (None, None, None),
    ]


def test_change_log_ignores_refetched_and_invalid_rows(spark, folder):
    changes_df = queries.delivery_change_log(spark, folder).filter("delivery_id = 'd1'")
    assert collect_sorted_tuples(
        changes_df,
        "id",
        "version_no",
        "changed_fields",
        "order_sum_change",
        "tip_sum_change",
    ) == [
        (1, 1, None, None, None),
        (3, 2, "courier_id,order_sum", 200, 0),
        (5, 3, "courier_id,order_sum", -200, 0),
    ]


def test_lookback_window_includes_lag_of_exactly_seven_days(spark, folder):
    assert collect_sorted_tuples(queries.lookback_coverage(spark, folder)) == [
        ("correction", 1, 2, 1.0, True),
        ("first", 1, 2, 0.5, True),
        ("first", 7, 1, 0.75, True),
        ("first", 8, 1, 1.0, False),
    ]


def test_compaction_keeps_latest_valid_row_and_all_invalid_rows(spark, folder):
    compacted_rows = collect_sorted_tuples(
        queries.compact_raw_deliveries(spark, folder), "id", "is_valid", "rows_replaced"
    )
    assert compacted_rows == [
        (4, False, 0),
        (5, True, 3),
        (6, True, 0),
        (7, True, 0),
        (8, True, 0),
    ]


def test_compacted_log_is_range_partitioned_by_id(spark, small_folder, tmp_path):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        queries.compact_raw_deliveries(spark, small_folder, root=str(tmp_path))
    ids_per_file = sorted(
        pq.read_table(path)["id"].to_pylist() for path in tmp_path.rglob("*.parquet")
    )
    assert len(ids_per_file) > 1 and sum(ids_per_file, []) == sorted(
        sum(ids_per_file, [])
    )


def test_snapshot_includes_only_rows_ingested_strictly_before_it(spark, folder):
    assert collect_sorted_tuples(
        queries.facts_as_of_snapshots(
            spark,
            folder,
            moments=[
                get_ingestion_time(3),
                get_ingestion_time(4),
                get_ingestion_time(7),
            ],
        )
    ) == [
        (get_ingestion_time(3), 2024, 6, 2, 2, 1050, 0),
        (get_ingestion_time(4), 2024, 6, 2, 2, 1250, 0),
        (get_ingestion_time(7), 2024, 5, 1, 1, 1000, 0),
        (get_ingestion_time(7), 2024, 6, 1, 1, 1000, 0),
    ]


def test_handover_groups_are_transitive_across_log_and_facts(spark, folder):
    groups = collect_sorted_tuples(queries.courier_handover_groups(spark, folder))
    assert groups == [("c1", "c1", 3, 2), ("c2", "c1", 3, 1), ("c3", "c1", 3, 1)]
