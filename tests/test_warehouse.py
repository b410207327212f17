"""Tests for warehouse transactions, compaction and shared directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    make_couriers,
    make_fact,
    frame,
    collect_sorted_tuples,
    make_warehouse,
)
from waybill.session import get_shared_dir
from waybill.sources.warehouse import ConcurrentWriteError, Warehouse
from waybill.tables import COURIERS, DELIVERIES


def test_multi_table_commit_is_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with warehouse.transaction() as tx:
        tx.append(COURIERS, frame(spark, COURIERS, make_couriers("a")))
        tx.append(DELIVERIES, frame(spark, DELIVERIES, [make_fact(1)]))
        assert (tx.read(COURIERS).count(), warehouse.read(COURIERS).count()) == (1, 0)
    reopened = Warehouse(spark, tmp_path)
    assert (reopened.read(COURIERS).count(), reopened.read(DELIVERIES).count()) == (
        1,
        1,
    )


def test_replace_preserves_input_files_and_earlier_reads(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, dm_couriers=make_couriers("a"))
    input_files = {
        path: path.read_bytes()
        for path in (tmp_path / "input").rglob("*")
        if path.is_file()
    }
    original_df = warehouse.read(COURIERS)
    with warehouse.transaction() as tx:
        tx.replace(COURIERS, frame(spark, COURIERS, make_couriers("b")))
    assert (
        collect_sorted_tuples(original_df, "courier_id"),
        collect_sorted_tuples(warehouse.read(COURIERS), "courier_id"),
    ) == ([("a",)], [("b",)])
    assert input_files == {
        path: path.read_bytes()
        for path in (tmp_path / "input").rglob("*")
        if path.is_file()
    }


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as slow_tx:
        slow_tx.marks["writer"] = "slow"
        with warehouse.transaction() as fast_tx:
            fast_tx.marks["writer"] = "fast"
    assert warehouse.snapshot().marks == {"writer": "fast"}


def test_compaction_merges_files_and_preserves_duplicate_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(3):
        with warehouse.transaction() as tx:
            tx.append(
                DELIVERIES, frame(spark, DELIVERIES, [make_fact(1), make_fact(2)])
            )
    warehouse.compact(DELIVERIES)
    assert len(warehouse.read(DELIVERIES).inputFiles()) == 1
    assert (
        collect_sorted_tuples(warehouse.read(DELIVERIES), "id")
        == [(1,)] * 3 + [(2,)] * 3
    )
    assert warehouse.unused_folders(DELIVERIES) == [
        folder.path for folder in tx.folders(DELIVERIES)
    ]


def test_unused_folders_excludes_live_folders_when_root_is_uri(spark, tmp_path):
    with Warehouse(spark, tmp_path).transaction() as tx:
        tx.append(COURIERS, frame(spark, COURIERS, make_couriers("a")))
        tx.append(DELIVERIES, frame(spark, DELIVERIES, [make_fact(1)]))
    uri_warehouse = Warehouse(spark, tmp_path.as_uri())
    assert (
        uri_warehouse.unused_folders(COURIERS)
        == uri_warehouse.unused_folders(DELIVERIES)
        == []
    )


def test_default_root_is_under_shared_dir(spark):
    assert Path(Warehouse(spark).root).parent == Path(get_shared_dir(spark))


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))
