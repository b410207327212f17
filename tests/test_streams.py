"""Test that streams match the batch result for any micro-batch split, including across restarts and replays."""

from random import Random

import pytest
from pyspark.errors import StreamingQueryException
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
    write_tables,
)
from waybill.plans.detail.cursors import DELIVERY_LOAD, save_cursor
from waybill.plans.marts.running_ledger import RUNNING_LEDGER
from waybill.sources.files import FileSystemClient
from waybill.sources.folders import stream_table
from waybill.sources.warehouse import Warehouse
from waybill.streaming import deliveries, queries
from waybill.streaming.arrivals import stream_new_rows
from waybill.streaming.loads import get_blocking_row_id
from waybill.streaming.marts import start_ledger_stream
from waybill.tables import INPUT_TABLES, RAW_DELIVERIES, SALE_LINES

# Each stream's source tables, and whether their rows may arrive out of order.
STREAMS = {
    "stream_stage_deliveries": (["feed_pages"], False),
    "stream_loads": (["raw_couriers", "raw_deliveries"], False),
    "stream_delivery_changes": (["raw_deliveries"], False),
    "stream_fact_upsert": (["raw_deliveries"], True),
    "stream_courier_wait": (["raw_couriers", "raw_deliveries"], True),
    "stream_courier_ledger": (["raw_deliveries"], True),
    "stream_settlement_report": (["fct_product_sales"], True),
    "stream_intake_windows": (["raw_deliveries"], True),
    "stream_low_rating_alerts": (["fct_deliveries"], True),
}


def make_failing_commit(after_commit: bool):
    """Return a `publish_text` stub that simulates a crash just before or just after the commit."""
    original_publish = FileSystemClient.publish_text

    def failing_publish(fs, path, text):
        if after_commit:
            original_publish(fs, path, text)
        raise InterruptedError("stopped by the test")

    return failing_publish


def test_log_stream_reads_committed_rows_exactly_once_across_compactions(
    spark, tmp_path, monkeypatch
):
    source = Warehouse(spark, tmp_path / "source, with a comma")

    def append(tx, log_id):
        tx.append(
            RAW_DELIVERIES,
            frame(
                spark, RAW_DELIVERIES, log_rows(make_delivery_record(), first_id=log_id)
            ),
        )

    def commit(*log_ids):
        with source.transaction() as tx:
            for log_id in log_ids:
                append(tx, log_id)

    def run_stream():
        latest_df = queries.stream_fact_upsert(
            spark, source.snapshot(), root=str(tmp_path / "stream")
        )
        return collect_sorted_tuples(latest_df, "log_id", "log_rows")

    assert run_stream() == []
    commit(1)
    append(source.transaction(), 99)
    assert run_stream() == [(1, 1)]

    commit(2)
    source.compact(RAW_DELIVERIES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            FileSystemClient, "publish_text", make_failing_commit(after_commit=True)
        )
        run_stream()
    commit(3)
    assert run_stream() == [(3, 3)]

    commit(4, 5)
    with source.transaction() as tx:
        tx.remove(RAW_DELIVERIES, spark.range(5, 6))
    assert run_stream() == run_stream() == [(4, 4)]


def test_stream_rejects_rewritten_table_without_ids(spark, tmp_path):
    source = make_warehouse(spark, tmp_path, fct_product_sales=[{"order_id": 1}])
    target = Warehouse(spark, tmp_path / "stream")
    stream_new_rows(target, source.snapshot(), SALE_LINES)
    source.compact(SALE_LINES)
    with pytest.raises(ValueError, match="was rewritten"):
        stream_new_rows(target, source.snapshot(), SALE_LINES)


def test_courier_only_batch_unblocks_pending_deliveries_up_to_invalid_row(
    spark, tmp_path
):
    folder = tmp_path / "input"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    records = [
        make_delivery_record("d1"),
        make_delivery_record("d2", "late"),
        "not a record",
        make_delivery_record("d4"),
    ]

    def process_batch(part, **tables):
        facts_df = queries.stream_loads(
            spark, write_tables(folder, part, **tables), root=warehouse.root
        )
        return [
            delivery_id
            for (delivery_id,) in collect_sorted_tuples(facts_df, "delivery_id")
        ], get_blocking_row_id(warehouse.snapshot(), DELIVERY_LOAD)

    assert process_batch(
        0, dm_couriers=make_couriers("c1"), raw_deliveries=log_rows(*records)
    ) == (["d1"], 2)
    assert process_batch(1, raw_couriers=log_rows({"_id": "late", "name": "Late"})) == (
        ["d1", "d2"],
        3,
    )
    with warehouse.transaction() as tx:
        save_cursor(tx, DELIVERY_LOAD, 3)
    assert process_batch(
        2, raw_deliveries=log_rows(make_delivery_record("d5"), first_id=5)
    ) == (["d1", "d2", "d4", "d5"], None)


def test_invalid_rows_are_quarantined_and_do_not_overwrite_valid_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = write_tables(
        tmp_path / "input",
        raw_deliveries=log_rows(make_delivery_record(), make_delivery_record(rate=0)),
    )
    assert collect_sorted_tuples(
        queries.stream_fact_upsert(spark, folder, root=warehouse.root),
        "log_id",
        "log_rows",
    ) == [(1, 1)]
    quarantined_df = warehouse.read(
        deliveries.get_quarantine_table(deliveries.LATEST_DELIVERIES)
    )
    assert collect_sorted_tuples(quarantined_df, "id", "reason") == [
        (2, "rate: not_positive")
    ]


def test_running_stream_picks_up_new_files(spark, tmp_path):
    folder = tmp_path / "input"
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    log_df = stream_table(
        spark,
        write_tables(folder, raw_deliveries=log_rows(make_delivery_record(rate=5))),
        RAW_DELIVERIES,
    )
    query = deliveries.start_latest_deliveries_stream(
        warehouse, log_df, every="1 second"
    )
    try:
        query.processAllAvailable()
        write_tables(
            folder, 1, raw_deliveries=log_rows(make_delivery_record(rate=3), first_id=2)
        )
        # Wait twice: the first call may return after a trigger that listed the directory just before the file appeared.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        warehouse.read(deliveries.LATEST_DELIVERIES), "rate", "log_rows"
    ) == [(3, 2)]


def test_streamed_ledger_is_initialized_before_any_row_arrives(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, fct_deliveries=[make_fact(1)])
    (tmp_path / "silent" / "raw_deliveries.parquet").mkdir(parents=True)
    start_ledger_stream(
        warehouse, stream_table(spark, tmp_path / "silent", RAW_DELIVERIES), every=None
    ).awaitTermination()
    assert collect_sorted_tuples(
        warehouse.read(RUNNING_LEDGER), "courier_id", "orders_count"
    ) == [("c1", 1)]


def test_settlements_preserve_nulls_and_duplicates_without_broadcast(
    spark, tmp_path, no_broadcasts
):
    def process_batch(part, *sale_lines, **tables):
        rows = [dict(zip(SALE_LINES.columns, line, strict=True)) for line in sale_lines]
        folder = write_tables(
            tmp_path / "input", part, fct_product_sales=rows, **tables
        )
        report_df = queries.stream_settlement_report(
            spark, folder, root=str(tmp_path / "warehouse")
        )
        return collect_sorted_tuples(
            report_df,
            "restaurant_id",
            "orders_count",
            "orders_total_sum",
            "restaurant_reward_sum",
        )

    dimensions = {
        "dm_orders": [
            {
                "id": order_id,
                "restaurant_id": restaurant_id,
                "timestamp_id": 1,
                "order_status": "CLOSED",
            }
            for order_id, restaurant_id in [
                (1, 1),
                (2, 2),
                (2, 2),
                (3, 3),
                (4, None),
                (None, 1),
            ]
        ],
        "dm_restaurants": [
            {"id": restaurant_id, "active_to": FAR_FUTURE}
            for restaurant_id in (1, 2, 3)
        ],
        "dm_timestamps": [{"id": 1, "order_date": NOON.date()}],
    }
    base_lines = [(order_id, 100, 10, 0) for order_id in (1, 1, 2, 4, 77, None)]
    assert process_batch(0, **dimensions) == []
    assert process_batch(1, *base_lines, (3, None, 5, None)) == [
        (1, 1, 200, 130),
        (2, 2, 200, 130),
        (3, 1, None, None),
    ]
    assert (
        process_batch(2, (1, 40, None, 0), (3, 8, 1, 0))
        == process_batch(3)
        == [(1, 1, 240, 130), (2, 2, 200, 130), (3, 1, 8, 5)]
    )


def test_late_arriving_high_rating_retracts_alert(spark, tmp_path):
    def process_batch(part, *ratings):
        rows = [
            make_fact(10 * part + i, order_ts=NOON, rate=rating)
            for i, rating in enumerate(ratings)
        ]
        folder = write_tables(tmp_path / "input", part, fct_deliveries=rows)
        return queries.stream_low_rating_alerts(
            spark, folder, root=str(tmp_path / "warehouse")
        ).count()

    assert [process_batch(0, 3, 4, 4), process_batch(1, 5)] == [7, 0]


def test_change_feed_rejects_out_of_order_rows(spark, tmp_path):
    def process_batch(part, log_id):
        folder = write_tables(
            tmp_path / "input",
            part,
            raw_deliveries=log_rows(make_delivery_record(), first_id=log_id),
        )
        queries.stream_delivery_changes(spark, folder, root=str(tmp_path / "warehouse"))

    process_batch(0, log_id=9)
    with pytest.raises(StreamingQueryException, match="Log row 4 arrived after row 9"):
        process_batch(1, log_id=4)
