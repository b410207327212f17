"""Tests that incremental runs write only what changed and that an interruption between runs loses no data."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    make_couriers,
    make_delivery_record,
    make_fact,
    frame,
    log_rows,
    make_response,
    collect_sorted_tuples,
    write_tables,
)
from waybill.cli import main
from waybill.plans.detail import queries as detail
from waybill.plans.detail.cursors import DELIVERY_LOAD
from waybill.plans.marts import queries as marts
from waybill.plans.marts import restatement
from waybill.plans.staging.landing import DELIVERY_FEED, ingest_pages
from waybill.sources.warehouse import Warehouse
from waybill.streaming import queries as streams
from waybill.streaming.loads import get_late_rows_table
from waybill.tables import DELIVERIES, FEED_PAGES, RAW_DELIVERIES, Table


def count_rows_written(root: Path, table_name: str) -> int:
    """Count the rows in a table's data and correction files, including superseded rows."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in root.glob(f"{table_name}*/**/*.parquet")
    )


def in_month(number: int, **values) -> dict:
    return make_delivery_record(
        f"d{number}", order_ts=f"2024-{number % 6 + 1:02}-01 12:00:00", **values
    )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (detail.load_deliveries, "fct_deliveries"),
        (streams.stream_fact_upsert, "latest_deliveries"),
    ],
)
def test_upserts_across_all_months_write_one_row_per_change(
    spark, tmp_path, query, table
):
    root = tmp_path / "warehouse"
    folder = write_tables(
        tmp_path,
        dm_couriers=make_couriers("c1"),
        raw_deliveries=log_rows(*map(in_month, range(120))),
    )
    query(spark, folder, root=str(root))
    for part in (1, 2):
        changed_records = [
            *(in_month(number, sum=part) for number in range(part, part + 6)),
            in_month(200 + part, sum=part),
        ]
        write_tables(
            tmp_path,
            part,
            raw_deliveries=log_rows(*changed_records, first_id=1000 * part),
        )
        result_df = query(spark, folder, root=str(root))
        assert count_rows_written(root, table) == 120 + 7 * part
    assert collect_sorted_tuples(result_df.groupBy("order_sum").count()) == [
        (1, 2),
        (2, 7),
        (1000, 113),
    ]


def test_compact_command_merges_corrections_and_deletes(spark, tmp_path, no_broadcasts):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.transaction() as tx:
        tx.append(
            DELIVERIES,
            frame(spark, DELIVERIES, [make_fact(1), make_fact(2), make_fact(3)]),
        )
        tx.correct(
            DELIVERIES,
            frame(spark, DELIVERIES, [make_fact(1, rate=1), make_fact(2, rate=1)]),
        )
        tx.correct(
            DELIVERIES,
            frame(
                spark, DELIVERIES, [make_fact(1, rate=2, order_ts=datetime(2023, 1, 1))]
            ),
        )
        tx.remove(DELIVERIES, frame(spark, DELIVERIES, [make_fact(2)]).select("id"))
    assert main(["compact", "--warehouse", warehouse.root]) == 0
    assert collect_sorted_tuples(
        tx.read(DELIVERIES), "id", "rate"
    ) == collect_sorted_tuples(warehouse.read(DELIVERIES), "id", "rate")
    assert collect_sorted_tuples(tx.read(DELIVERIES), "id", "rate") == [(1, 2), (3, 5)]
    assert tx.is_scattered(DELIVERIES) and not warehouse.snapshot().is_scattered(
        DELIVERIES
    )


def test_late_empty_page_does_not_rewrite_raw_log_folders(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    folders = []
    for responses in (
        [
            make_response(1, 0, [{}]),
            make_response(2, 2, [{}, {}]),
            make_response(3, 4, []),
        ],
        [make_response(4, 1, [])],
    ):
        with warehouse.transaction() as tx:
            ingest_pages(tx, DELIVERY_FEED, frame(spark, FEED_PAGES, responses))
        folders.append(tx.folders(RAW_DELIVERIES))
    assert folders[0] == folders[1] and collect_sorted_tuples(
        warehouse.read(RAW_DELIVERIES), "id"
    ) == [(1,)]


def test_clears_pending_rows_once_loaded_and_reports_late_rows(spark, tmp_path, caplog):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    records = [make_delivery_record(f"d{number}", f"c{number}") for number in (1, 2, 3)]
    folder = write_tables(
        tmp_path,
        dm_couriers=make_couriers("c1"),
        raw_deliveries=log_rows(*records, first_id=10),
    )
    streams.stream_loads(spark, folder, root=warehouse.root)
    late_rows = {
        "raw_couriers": log_rows({"_id": "c2", "name": ""}),
        "raw_deliveries": log_rows(make_delivery_record("d0")),
    }
    write_tables(tmp_path, 1, **late_rows)

    assert collect_sorted_tuples(
        streams.stream_loads(spark, folder, root=warehouse.root), "delivery_id"
    ) == [("d1",), ("d2",)]
    assert collect_sorted_tuples(
        warehouse.read(Table("waiting_deliveries", {"id": "bigint"}))
    ) == [(12,)]
    assert collect_sorted_tuples(
        warehouse.read(get_late_rows_table(DELIVERY_LOAD)), "id"
    ) == [(1,)]
    assert "1 rows arrived behind the cursor" in caplog.text


def test_restatement_recovers_from_crash_with_orphan_row_in_ledger(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    tables = {
        "fct_deliveries": [make_fact(1), make_fact(2, "orphan")],
        "raw_deliveries": log_rows(make_delivery_record(sum=5000)),
    }
    folder = write_tables(tmp_path, dm_couriers=make_couriers("c1"), **tables)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(restatement, "restate", lambda tx: 1 / 0)
        marts.late_data_restatement(spark, folder, root=warehouse.root)

    for expected in ([("c1", 300)], []):
        adjustments_df = marts.late_data_restatement(spark, folder, root=warehouse.root)
        assert (
            collect_sorted_tuples(adjustments_df, "courier_id", "adjustment")
            == expected
        )
    assert collect_sorted_tuples(
        warehouse.read(restatement.ADJUSTMENTS), "restatement_no", "adjustment"
    ) == [(1, 300)]
    assert collect_sorted_tuples(
        warehouse.read(restatement.RESTATED_LEDGER), "courier_reward_sum"
    ) == [(200,), (500,)]


def test_incremental_refresh_flags_only_months_in_latest_load(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    folder = write_tables(
        tmp_path, dm_couriers=make_couriers("c1"), raw_deliveries=log_rows(in_month(0))
    )
    marts.refresh_ledger_incremental(spark, folder, root=root)
    write_tables(tmp_path, 1, raw_deliveries=log_rows(in_month(1), first_id=2))
    ledger_df = marts.refresh_ledger_incremental(spark, folder, root=root)
    assert collect_sorted_tuples(ledger_df, "settlement_month", "is_touched") == [
        (1, False),
        (2, True),
    ]
