"""End-to-end CLI tests, from feed ingestion to both data marts."""

import pytest

from tests.support import (
    NOON,
    make_couriers,
    make_delivery_record,
    make_fact,
    frame,
    log_rows,
    write_feed_pages,
    make_response,
    collect_sorted_tuples,
    write_tables,
)
from waybill.catalog import QUERIES
from waybill.cli import main
from waybill.plans.staging.fetching import (
    build_range_selection,
    build_scheduled_selections,
)
from waybill.sources.warehouse import Warehouse
from waybill.tables import FEED_PAGES, FLAT_DELIVERIES, LEDGER


def test_fetch_and_run_build_ledger_idempotently(spark, tmp_path):
    feeds = [
        [{"_id": "c1", "name": "Анна"}],
        [make_delivery_record(f"d{i}") for i in range(60)],
        [],
    ]
    for selection, records in zip(build_scheduled_selections(NOON), feeds, strict=True):
        url = write_feed_pages(tmp_path, selection, records)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    common_args = ["--warehouse", warehouse.root, "--as-of", NOON.isoformat()]

    assert main(["fetch", "--url", url, *common_args]) == 0
    for _ in range(2):
        assert main(["run", *common_args]) == 0
        ledger = collect_sorted_tuples(
            warehouse.read(LEDGER), "courier_name", "orders_count", "courier_reward_sum"
        )
        assert ledger == [("Анна", 60, 12000)]


def test_reloading_same_day_does_not_duplicate_rows(spark, tmp_path):
    url = write_feed_pages(
        tmp_path,
        build_range_selection(NOON.date(), NOON.date()),
        [make_delivery_record()],
        sort_field="order_ts",
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    day = NOON.date().isoformat()
    for _ in range(2):
        assert (
            main(
                [
                    "reload",
                    "--warehouse",
                    warehouse.root,
                    "--url",
                    url,
                    "--lanes",
                    "2",
                    day,
                    day,
                ]
            )
            == 0
        )
    assert collect_sorted_tuples(warehouse.read(FLAT_DELIVERIES), "delivery_id") == [
        ("d1",)
    ]


def test_failed_load_exits_nonzero_and_skips_marts(spark, tmp_path, capsys):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = write_tables(tmp_path / "input", raw_couriers=log_rows("not a record"))
    assert main(["init", "--warehouse", warehouse.root, "--tables", folder]) == 0
    assert [
        main([job, "--warehouse", warehouse.root]) for job in ("stage", "load", "run")
    ] == [0, 1, 1]
    assert "first_invalid_id=1" in capsys.readouterr().out
    assert not warehouse.snapshot().has(LEDGER)


def test_missing_warehouse_exits_with_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        main(["marts", "--warehouse", str(tmp_path / "mistyped")])


def test_lists_queries_and_writes_query_output(spark, small_folder, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [
        line.partition(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
    assert (
        main(
            [
                "query",
                "backlog_status",
                "--tables",
                small_folder,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_queries_read_loaded_warehouse_tables(spark, tmp_path):
    backlog = log_rows(
        make_delivery_record("d1", sum=5000), make_delivery_record("d2", sum=3000)
    )
    facts = [make_fact(1), make_fact(3, "c2")]
    tables = {
        "dm_couriers": make_couriers("c1", "c2"),
        "fct_deliveries": facts,
        "raw_deliveries": backlog,
    }
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    assert (
        main(["init", *warehouse_args, "--tables", write_tables(tmp_path, **tables)])
        == main(["load", *warehouse_args])
        == 0
    )

    def run_query(name, *options):
        assert (
            main(
                [
                    "query",
                    name,
                    *warehouse_args,
                    "--output",
                    str(tmp_path / name),
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    assert collect_sorted_tuples(
        run_query("delivery_payouts"), "delivery_id", "payout"
    ) == [("d1", 500), ("d2", 300), ("d3", 200)]
    assert collect_sorted_tuples(
        run_query("courier_ledger_monthly"), "courier_reward_sum"
    ) == [(200,), (800,)]
    assert collect_sorted_tuples(
        run_query("top_couriers_monthly", "--set", "places=1"), "courier_id"
    ) == [("c1",)]
    with pytest.raises(SystemExit, match="it has: places"):
        run_query("top_couriers_monthly", "--set", "place=1")


def test_follow_propagates_new_pages_to_ledger(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    folder = write_tables(tmp_path, dm_couriers=make_couriers("c1"))
    assert main(["init", "--warehouse", warehouse.root, "--tables", folder]) == 0
    for fetch_id in (1, 2):
        bodies = [[make_delivery_record(f"d{fetch_id}")], []]
        pages = [
            make_response(2 * fetch_id + offset, offset, body, fetch_id=fetch_id)
            for offset, body in enumerate(bodies)
        ]
        with warehouse.transaction() as tx:
            tx.append(FEED_PAGES, frame(spark, FEED_PAGES, pages))
        assert main(["follow", "--warehouse", warehouse.root, "--once"]) == 0
        assert collect_sorted_tuples(warehouse.read(LEDGER), "orders_count") == [
            (fetch_id,)
        ]
