"""Tests for the courier and delivery loads: load rules, cursors and recovery after an interruption."""

import json
from dataclasses import astuple
from datetime import datetime, timedelta

import pytest

from tests.support import (
    FAR_FUTURE,
    NOON,
    make_couriers,
    make_delivery_record,
    make_fact,
    frame,
    log_rows,
    collect_sorted_tuples,
    make_warehouse,
)
from waybill.plans.detail import loads, quarantine
from waybill.plans.detail.catch_up import backfill_runs
from waybill.plans.detail.cursors import COURIER_LOAD, DELIVERY_LOAD, read_cursor
from waybill.sources.files import FileSystemClient
from waybill.tables import (
    COURIERS,
    DELIVERIES,
    RAW_COURIERS,
    RAW_DELIVERIES,
    WORKFLOW_SETTINGS,
)

BACKLOG = [
    make_delivery_record("d1", "c1", sum=100),
    make_delivery_record("d1", "c1", sum=150),
    make_delivery_record("d2", "c9", sum=200),
    make_delivery_record("d3", "c1", sum=300),
    make_delivery_record("d1", "c2", sum=175),
]


def make_warehouse_with_backlog(spark, folder, records=BACKLOG, **tables):
    late_courier = log_rows({"_id": "c9", "name": "Late"})
    default_tables = {
        "dm_couriers": make_couriers("c1", "c2"),
        "raw_couriers": late_courier,
        "raw_deliveries": log_rows(*records),
    }
    return make_warehouse(spark, folder, **{**default_tables, **tables})


def collect_facts(warehouse):
    return collect_sorted_tuples(
        warehouse.read(DELIVERIES), "id", "delivery_id", "courier_id", "order_sum"
    )


def get_workflow_cursor(warehouse, workflow=DELIVERY_LOAD):
    return read_cursor(warehouse.read(WORKFLOW_SETTINGS), workflow)


def test_courier_load_keeps_earliest_name(spark, tmp_path):
    records = [
        {"_id": "c1", "name": "Анна"},
        {"_id": "c2", "name": "Boris"},
        {"_id": "c1", "name": "Renamed"},
    ]
    warehouse = make_warehouse(spark, tmp_path, raw_couriers=log_rows(*records))

    assert loads.load_couriers(warehouse).rows_inserted == 2
    assert collect_sorted_tuples(warehouse.read(COURIERS)) == [
        (1, "c1", "Анна", NOON + timedelta(minutes=1), FAR_FUTURE),
        (2, "c2", "Boris", NOON + timedelta(minutes=2), FAR_FUTURE),
    ]
    assert get_workflow_cursor(warehouse, COURIER_LOAD) == 3

    version = warehouse.snapshot().version
    assert loads.load_couriers(warehouse).rows_consumed == 0
    assert warehouse.snapshot().version == version


def test_failed_courier_load_skips_delivery_load(spark, tmp_path):
    warehouse = make_warehouse_with_backlog(
        spark,
        tmp_path,
        raw_couriers=log_rows({"_id": "c9", "name": "Late"}, {"_id": "c8"}),
    )
    version = warehouse.snapshot().version
    courier_result, delivery_result = loads.load_detail_store(warehouse)
    assert (
        courier_result.outcome,
        courier_result.first_invalid_id,
        delivery_result.outcome,
    ) == (loads.FAILED, 2, loads.SKIPPED)
    assert warehouse.snapshot().version == version


def test_delivery_load_is_blocked_until_courier_is_loaded(spark, tmp_path):
    warehouse = make_warehouse_with_backlog(spark, tmp_path)
    versions = set()
    for _ in range(2):
        result = loads.load_deliveries(warehouse)
        assert (result.outcome, result.blocking_id, result.blocking_courier_id) == (
            loads.BLOCKED,
            3,
            "c9",
        )
        assert (collect_facts(warehouse), get_workflow_cursor(warehouse)) == (
            [(1, "d1", "c1", 150)],
            2,
        )
        versions.add(warehouse.snapshot().version)
    assert len(versions) == 1

    assert [result.outcome for result in loads.load_detail_store(warehouse)] == [
        loads.DONE,
        loads.DONE,
    ]
    assert collect_facts(warehouse) == [
        (1, "d1", "c2", 175),
        (2, "d2", "c9", 200),
        (3, "d3", "c1", 300),
    ]
    assert get_workflow_cursor(warehouse) == 5


@pytest.mark.parametrize(
    "first",
    [
        make_delivery_record(rate=0),
        make_delivery_record(courier_id=None),
        "not a record",
    ],
)
def test_invalid_row_fails_load_even_if_superseded(spark, tmp_path, first):
    warehouse = make_warehouse_with_backlog(spark, tmp_path, [first, *BACKLOG[1:]])
    result = loads.load_deliveries(warehouse)
    assert (result.outcome, result.first_invalid_id, result.blocking_id) == (
        loads.FAILED,
        1,
        None,
    )
    assert (collect_facts(warehouse), get_workflow_cursor(warehouse)) == ([], -1)


def test_blocked_rows_are_not_validated_until_unblocked(spark, tmp_path):
    warehouse = make_warehouse_with_backlog(
        spark, tmp_path, [*BACKLOG[:3], "not a record", BACKLOG[4]]
    )
    assert loads.load_deliveries(warehouse).outcome == loads.BLOCKED
    assert loads.load_detail_store(warehouse)[1].outcome == loads.FAILED
    assert (collect_facts(warehouse), get_workflow_cursor(warehouse)) == (
        [(1, "d1", "c1", 150)],
        2,
    )


@pytest.mark.parametrize(
    ("owner", "step"), [(loads, "save_cursor"), (FileSystemClient, "publish_text")]
)
def test_interrupted_load_commits_nothing_and_rerun_recovers(
    spark, tmp_path, monkeypatch, owner, step
):
    warehouse = make_warehouse_with_backlog(spark, tmp_path)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(owner, step, raise_interrupted)
        loads.load_deliveries(warehouse)
    assert (collect_facts(warehouse), get_workflow_cursor(warehouse)) == ([], -1)

    loads.load_deliveries(warehouse)
    assert (collect_facts(warehouse), get_workflow_cursor(warehouse)) == (
        [(1, "d1", "c1", 150)],
        2,
    )


def test_correction_does_not_rewrite_month_partitions(spark, tmp_path):
    existing_facts = [
        make_fact(month, order_ts=datetime(2024, month, 1, 12), order_id="o1")
        for month in (4, 5, 6)
    ]
    refetched = make_delivery_record("d6")
    moved = make_delivery_record("d4")
    new = make_delivery_record("d7")
    warehouse = make_warehouse_with_backlog(
        spark, tmp_path, [refetched, moved, new], fct_deliveries=existing_facts
    )
    warehouse.compact(DELIVERIES)
    folders_before = warehouse.snapshot().folders(DELIVERIES)

    loads.load_deliveries(warehouse)
    folders_after = warehouse.snapshot().folders(DELIVERIES)
    assert [
        folder.month for folder in folders_before if folder not in folders_after
    ] == []
    assert [row[:2] for row in collect_facts(warehouse)] == [
        (4, "d4"),
        (5, "d5"),
        (6, "d6"),
        (7, "d7"),
    ]


@pytest.mark.parametrize("cursor", ['"7"', "7.0", "true", "null", "1" * 30])
def test_invalid_cursor_falls_back_to_initial_value(spark, cursor):
    row = {
        "id": 1,
        "workflow_key": DELIVERY_LOAD.key,
        "workflow_settings": f'{{"last_loaded_id": {cursor}}}',
    }
    assert read_cursor(frame(spark, WORKFLOW_SETTINGS, [row]), DELIVERY_LOAD) == -1


def test_save_cursor_preserves_other_settings_and_workflows(spark, tmp_path):
    settings = [
        {
            "id": 4,
            "workflow_key": DELIVERY_LOAD.key,
            "workflow_settings": '{"note": "ж", "last_loaded_id": 1}',
        },
        {"id": 7, "workflow_key": "menus", "workflow_settings": '{ "as": "written" }'},
    ]
    warehouse = make_warehouse_with_backlog(spark, tmp_path, wf_settings=settings)
    loads.load_detail_store(warehouse)
    assert collect_sorted_tuples(warehouse.read(WORKFLOW_SETTINGS)) == [
        (4, DELIVERY_LOAD.key, '{"last_loaded_id": 5, "note": "ж"}'),
        (7, "menus", '{ "as": "written" }'),
        (8, COURIER_LOAD.key, '{"last_loaded_id": 1}'),
    ]


def test_quarantine_load_is_idempotent_and_retries_pending_rows(spark, tmp_path):
    superseded = make_delivery_record("d4", "c9", sum=1)
    newer = make_delivery_record("d4", "c1", sum=2)
    invalid = make_delivery_record("d5", rate=0, sum=None)
    warehouse = make_warehouse_with_backlog(
        spark, tmp_path, [*BACKLOG, superseded, newer, invalid]
    )

    for _ in range(2):
        quarantine.load_deliveries_with_quarantine(warehouse)
        assert collect_facts(warehouse) == [
            (1, "d3", "c1", 300),
            (2, "d1", "c2", 175),
            (3, "d4", "c1", 2),
        ]
        assert collect_sorted_tuples(
            warehouse.read(quarantine.PENDING_DELIVERIES), "id", "is_superseded"
        ) == [(3, False), (6, True)]
        assert collect_sorted_tuples(
            warehouse.read(quarantine.QUARANTINE), "id", "object_value", "reason"
        ) == [(8, json.dumps(invalid), "rate: not_positive; sum: null")]
        assert get_workflow_cursor(warehouse) == 8

    loads.load_couriers(warehouse)
    quarantine.load_deliveries_with_quarantine(warehouse)
    assert collect_facts(warehouse)[2:] == [(3, "d4", "c1", 2), (4, "d2", "c9", 200)]
    assert warehouse.read(quarantine.PENDING_DELIVERIES).isEmpty()


def test_pending_row_does_not_overwrite_newer_row_from_regular_load(spark, tmp_path):
    warehouse = make_warehouse_with_backlog(
        spark, tmp_path, [make_delivery_record("d1", "c9", sum=1)]
    )
    quarantine.load_deliveries_with_quarantine(warehouse)
    with warehouse.transaction() as tx:
        tx.append(
            RAW_DELIVERIES,
            frame(
                spark,
                RAW_DELIVERIES,
                log_rows(make_delivery_record("d1", sum=2), first_id=2),
            ),
        )
    loads.load_detail_store(warehouse)

    quarantine.load_deliveries_with_quarantine(warehouse)
    assert collect_facts(warehouse) == [(1, "d1", "c1", 2)]


@pytest.mark.parametrize(
    "second_courier", [{"_id": "c8", "name": "Sound"}, "not a record"]
)
def test_backfill_matches_sequential_loads(spark, tmp_path, second_courier):
    def with_update_ts(rows, day_offsets):
        return [
            row | {"update_ts": NOON + timedelta(days=day)}
            for row, day in zip(rows, day_offsets, strict=True)
        ]

    records = [*BACKLOG, make_delivery_record("d6", "c8"), "not a record"]
    raw_tables = {
        RAW_COURIERS.name: with_update_ts(
            log_rows({"_id": "c9", "name": "Late"}, second_courier), [2, 3]
        ),
        RAW_DELIVERIES.name: with_update_ts(log_rows(*records), [1, 0, 1, 1, 2, 2, 3]),
    }
    run_times = [NOON + timedelta(days=day) for day in range(5)]

    def get_high_watermark(raw_table, run_ts):
        return max(
            (
                row["id"]
                for row in raw_tables[raw_table.name]
                if row["update_ts"] < run_ts
            ),
            default=-1,
        )

    sequential_warehouse = make_warehouse_with_backlog(
        spark, tmp_path / "stepwise", **raw_tables
    )
    expected = []
    for run_ts in run_times:
        loads.load_couriers(
            sequential_warehouse, up_to=get_high_watermark(RAW_COURIERS, run_ts)
        )
        result = loads.load_deliveries(
            sequential_warehouse, up_to=get_high_watermark(RAW_DELIVERIES, run_ts)
        )
        backlog_size = max(get_high_watermark(RAW_DELIVERIES, run_ts), 0) - max(
            result.cursor_after, 0
        )
        fact_count = sequential_warehouse.read(DELIVERIES).count()
        expected.append(
            (
                run_ts,
                result.outcome,
                result.blocking_id,
                result.cursor_after,
                backlog_size,
                fact_count,
            )
        )

    backfill_warehouse = make_warehouse_with_backlog(
        spark, tmp_path / "at_once", **raw_tables
    )
    assert [
        astuple(report) for report in backfill_runs(backfill_warehouse, run_times)
    ] == expected
    for table in (COURIERS, DELIVERIES, WORKFLOW_SETTINGS):
        assert collect_sorted_tuples(
            backfill_warehouse.read(table).drop("id")
        ) == collect_sorted_tuples(sequential_warehouse.read(table).drop("id"))
