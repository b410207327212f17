"""Test the physical plan properties that queries rely on to run at scale."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import NOON, make_fact, write_tables
from waybill.catalog import QUERIES
from waybill.plans.detail.cursors import filter_backlog
from waybill.plans.marts.ledger import monthly_ledger
from waybill.sources.folders import read_table
from waybill.sources.payloads import parse_valid_deliveries
from waybill.tables import COURIERS, DELIVERIES, RAW_DELIVERIES


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def checkpoint_plans(spark, monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(plan_of(df).partition("Initial Plan")[0])
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def test_ledger_scans_five_fact_columns_once_and_shuffles_only_partial_sums(
    spark, small_folder, plan_of
):
    ledger_df = monthly_ledger(
        read_table(spark, small_folder, DELIVERIES),
        read_table(spark, small_folder, COURIERS),
    )
    plan = plan_of(ledger_df, "formatted")
    scanned_columns = [
        re.findall(r"(\w+):", schema)
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scanned_columns == [
        ["courier_id", "order_ts", "rate", "order_sum", "tip_sum"],
        ["courier_id", "courier_name"],
    ]
    assert (
        plan.count("hashpartitioning(") == 1
        and "partial_sum" in plan
        and "Window" not in plan
    )


def test_checks_of_both_ledgers_share_one_scan_and_one_join(
    spark, awkward_folder, plan_of, checkpoint_plans
):
    count_plan = plan_of(QUERIES["check_ledger_constraints"](spark, awkward_folder))
    checkpoint_plan = "".join(checkpoint_plans)
    assert (
        checkpoint_plan.count("FileScan") == 2
        and checkpoint_plan.count("LeftOuter") == 1
        and "FileScan" not in count_plan
    )
    (distinct_subplan,) = re.findall(
        "Exchange hashpartitioning.*?Scan", count_plan, re.DOTALL
    )
    assert re.search("Filter .*listings", distinct_subplan)


def test_streamed_order_totals_are_joined_without_reshuffling(
    spark, awkward_folder, no_broadcasts, checkpoint_plans
):
    QUERIES["stream_settlement_report"](spark, awkward_folder)
    (join_plan,) = (
        plan for plan in checkpoint_plans if "SortMergeJoin [order_id" in plan
    )
    totals_subplan = join_plan.rpartition("Sort [order_id")[2]
    assert "total_sum" in totals_subplan and "Exchange" not in totals_subplan


def test_streamed_daily_totals_are_written_without_shuffle(
    spark, awkward_folder, monkeypatch, plan_of
):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        if "/settlement_totals/" in path:
            plans.append(plan_of(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    QUERIES["stream_settlement_report"](spark, awkward_folder)
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_payload_is_parsed_once_and_cursor_filter_is_pushed_down(
    spark, small_folder, plan_of
):
    versions_df = parse_valid_deliveries(
        filter_backlog(read_table(spark, small_folder, RAW_DELIVERIES), cursor=42)
    )
    plan = plan_of(versions_df.filter("rate > 3 AND order_sum > 0"), "formatted")
    assert plan.count("from_json(") == 1
    assert "GreaterThan(id,42)" in plan


def test_time_filters_are_pushed_down_to_scan(spark, small_folder, plan_of):
    plan = plan_of(
        QUERIES["deliveries_in_date_range"](spark, small_folder), "formatted"
    )
    assert "GreaterThanOrEqual(order_ts" in plan and "LessThan(order_ts" in plan


def test_limits_are_applied_before_shuffle(spark, small_folder, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(QUERIES["top_couriers_monthly"](spark, small_folder)),
    )
    assert "Exchange" not in plan_of(
        QUERIES["sorted_delivery_page"](spark, small_folder)
    )


def test_shifts_scan_facts_once_and_run_windows_only_over_aggregates(
    spark, awkward_folder, plan_of
):
    plan = plan_of(QUERIES["courier_shifts"](spark, awkward_folder))
    window_input_plan = plan.rpartition("- Window ")[2]
    assert plan.count("FileScan") == 1 and "partial_min(order_ts" in window_input_plan
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)


def test_shifts_preaggregate_adjacent_hours_before_shuffle(spark, tmp_path, plan_of):
    facts = [
        make_fact(hour, order_ts=NOON + timedelta(hours=hour, minutes=45))
        for hour in range(40)
    ]
    shifts_df = QUERIES["courier_shifts"](
        spark, write_tables(tmp_path, fct_deliveries=facts)
    )
    assert [shift.deliveries for shift in shifts_df.collect()] == [40]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=(\d+)", plan_of(shifts_df, "formatted")
    )
    assert max(map(int, shuffle_row_counts)) <= 21


def test_rolling_rating_shuffles_events_once(spark, awkward_folder, plan_of):
    ratings_df = QUERIES["courier_rolling_rating"](spark, awkward_folder)
    ratings_df.collect()
    assert plan_of(ratings_df).partition("Initial Plan")[0].count("FileScan") == 1


@pytest.mark.parametrize(
    "name",
    [
        "courier_rolling_rating",
        "courier_peak_load",
        "delivery_time_percentiles",
        "delivery_change_log",
        "deliveries_with_name_at_order",
        "assign_surrogate_keys",
        "courier_totals_per_delivery",
        "delivery_payouts",
    ],
)
def test_windows_are_sliced_to_avoid_hot_key_skew(
    spark, awkward_folder, no_broadcasts, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_folder))
    assert all("_slice" in line for line in plan.splitlines() if "- Window " in line)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", plan)
