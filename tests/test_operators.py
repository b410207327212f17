"""Test the operators against brute-force results on skewed data, where one key holds at least a third of the rows."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_df_equal, session_settings, collect_sorted_tuples
from waybill.functions.search import search_sorted
from waybill.operators import graph, joins, running
from waybill.operators.effects import fit_adjusted_means
from waybill.operators.graph import connected_components, count_partners
from waybill.operators.joins import fits_broadcast, join_batch, join_lookup
from waybill.operators.paging import get_sorted_page
from waybill.operators.skew import SLICE_COLUMN, build_hot_key_predicate, with_slices
from waybill.session import materialize, materialize_by_key

NUM_ROWS = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where key 0 holds a third of the rows, all with the same `moment`, and key 1 holds a sixth."""
    return materialize(
        spark.range(NUM_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 = 1 THEN 1 ELSE 2 + id % 997 END AS key",
            "CASE WHEN id % 3 = 0 THEN 7 ELSE pmod(hash(id), 50) END AS moment",
            "nullif(hash(id, 1) % 10, 0) AS value",
        )
    )


def test_hot_keys_are_detected_and_split_into_small_slices(skewed):
    slice_sizes = (
        with_slices(skewed, ["key"], ["moment", "id"])
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < NUM_ROWS / 16
    assert collect_sorted_tuples(
        skewed.filter(build_hot_key_predicate(skewed, ["key"])).select("key").distinct()
    ) == [(0,), (1,)]


def test_running_aggregates_match_unsliced_windows(skewed):
    order_cols = ["moment", "id"]
    value = F.col("value")
    actual = running.with_running_aggregates(
        with_slices(skewed, ["key"], order_cols),
        ["key"],
        order_cols,
        a=running.sum_before(value),
        b=running.max_before(value * F.col("id")),
        c=running.sum_overall(value),
        d=running.max_overall(value * F.col("id")),
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected = skewed.select(
        "id",
        F.zeroifnull(F.sum(value).over(preceding_window)).alias("a"),
        F.max(value * F.col("id")).over(preceding_window).alias("b"),
        F.sum(value).over(key_window).alias("c"),
        F.max(value * F.col("id")).over(key_window).alias("d"),
    )
    assert_df_equal(actual.select(expected.columns), expected.toArrow())


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_do_not_depend_on_partitioning(skewed, partitions):
    df = skewed.select(F.col("id").cast("string").alias("text")).repartition(partitions)
    numbered_df = running.with_row_numbers(df, ["text"], "number", after=5)
    assert collect_sorted_tuples(numbered_df, "number", "text") == list(
        enumerate(sorted(map(str, range(NUM_ROWS))), start=6)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join_without_broadcast(
    spark, skewed, no_broadcasts, how
):
    df = skewed.select(F.nullif("key", F.lit(1)).alias("key"), "id")
    lookup_df = spark.range(0, 1000, 2).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("found")
    )
    assert_df_equal(
        join_lookup(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("most_words", [2**22, 100, 10])
def test_join_batch_matches_plain_join_with_sparse_dense_or_no_bloom_filter(
    spark, skewed, no_broadcasts, monkeypatch, how, most_words
):
    monkeypatch.setattr(joins, "_MOST_WORDS", most_words)
    table_df = skewed.select(F.nullif("id", F.lit(20)).alias("id"), "value")
    batch_df = spark.range(0, 2 * NUM_ROWS, 40).withColumn("found", F.lit(True))
    assert_df_equal(
        join_batch(table_df, batch_df, ["id"], how),
        table_df.join(batch_df, "id", how).toArrow(),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize(("batch_rows", "is_filtered"), [(20, True), (200, False)])
def test_bloom_filter_is_used_only_when_table_is_larger_than_batch(
    spark, no_broadcasts, capsys, how, batch_rows, is_filtered
):
    table_df = materialize(spark.range(100).selectExpr("nullif(id % 90, 3) AS id"))
    batch_df = spark.range(batch_rows).selectExpr(
        "nullif(id % 150 * 2, 8) AS id", "true AS found"
    )
    joined_df = join_batch(table_df, batch_df, ["id"], how)
    joined_df.explain()
    assert ("bit_or" in capsys.readouterr().out) == is_filtered
    assert_df_equal(joined_df, table_df.join(batch_df, "id", how).toArrow())


def test_bloom_filter_has_low_false_positive_rate(spark, skewed):
    candidates_df, _ = joins._split_by_bloom_filter(skewed, spark.range(1000), ["id"])
    assert 1000 <= candidates_df.count() < 1000 + NUM_ROWS / 100


def test_materialize_by_key_restores_adaptive_execution_on_failure(spark, skewed):
    with pytest.raises(SparkRuntimeException, match="stopped by the test"):
        materialize_by_key(skewed.select(F.raise_error("stopped by the test")))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_join_lookup_rejects_mismatched_join_key_types(spark, skewed):
    with pytest.raises(TypeError, match="join key id"):
        join_lookup(skewed, spark.range(3).select(F.col("id").cast("int")), ["id"])


def test_fits_broadcast_uses_measured_size(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64KB"}):
        assert fits_broadcast(spark.range(100).withColumn("text", F.lit("short")))
        assert not fits_broadcast(
            spark.range(100).withColumn("text", F.repeat(F.lit("long"), 500))
        )


@pytest.mark.parametrize("boundaries", [[], [4], [7, 2, 2, 9], list(range(0, 16, 2))])
def test_search_sorted_counts_boundaries_at_or_below_value(spark, boundaries):
    actual = spark.range(-1, 17).select(
        "id", search_sorted(F.col("id"), boundaries).alias("passed")
    )
    assert collect_sorted_tuples(actual) == [
        (value, sum(boundary <= value for boundary in boundaries))
        for value in range(-1, 17)
    ]


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = list(range(100, 160))
    Random(0).shuffle(chain)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(200, 300)),
        (1, 2),
        (2, 1),
        (5, 5),
    ]
    expected = {
        **dict.fromkeys(chain, 100),
        **dict.fromkeys([*range(200, 300), 999], 200),
        1: 1,
        2: 1,
    }
    components_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())


def test_count_partners_handles_overlapping_large_and_small_groups(spark):
    rng = Random(0)
    group_sizes = [200, 150, 120, *range(10, 40), *[2] * 100, 1]
    groups = {
        f"g{i}": rng.sample(range(600), size) for i, size in enumerate(group_sizes)
    }
    neighbours_by_member = defaultdict(set)
    for members in groups.values():
        for member in members:
            neighbours_by_member[member].update(members)
    rows = [(group, member) for group, members in groups.items() for member in members]
    partners_df = count_partners(
        materialize(spark.createDataFrame(rows, "g string, m int")), "g", "m"
    )
    assert collect_sorted_tuples(partners_df) == sorted(
        (member, len(neighbours) - 1)
        for member, neighbours in neighbours_by_member.items()
    )


def test_pair_count_does_not_grow_with_members_of_40_overlapping_groups(
    spark, monkeypatch
):
    original_class_meetings = graph.class_meetings
    pair_dfs = []
    monkeypatch.setattr(
        graph,
        "class_meetings",
        lambda classes: pair_dfs.append(original_class_meetings(classes))
        or pair_dfs[-1],
    )
    for num_members in (400, 800):
        df = (
            spark.range(num_members)
            .selectExpr("id AS m", "explode(sequence(0, 39)) AS g")
            .filter("g != m % 40")
        )
        assert collect_sorted_tuples(count_partners(materialize(df), "g", "m")) == [
            (m, num_members - 1) for m in range(num_members)
        ]
    assert pair_dfs[0].count() == pair_dfs[1].count()


def test_adjusted_means_match_dense_ridge_solution(spark):
    rng = Random(0)
    num_groups = 20
    num_slots = 6
    penalty = 10.0
    group_ids = [max(rng.randrange(-10, num_groups), 0) for _ in range(600)]
    rows = [
        (group, rng.randrange(num_slots - 1), rng.randint(1, 5)) for group in group_ids
    ]
    design_matrix = np.zeros((len(rows), num_groups + num_slots))
    for i, (group, slot, _) in enumerate(rows):
        design_matrix[i, [group, num_groups + slot]] = 1
    values = np.array([value for *_, value in rows])
    effects = np.linalg.solve(
        design_matrix.T @ design_matrix + penalty * np.eye(num_groups + num_slots),
        design_matrix.T @ (values - values.mean()),
    )

    fitted_df = fit_adjusted_means(
        spark.createDataFrame(rows, "g int, s int, v int"),
        "g",
        "v",
        F.col("s"),
        num_slots,
        penalty,
    )
    assert dict(collect_sorted_tuples(fitted_df, "g", "rows")) == Counter(
        group for group, *_ in rows
    )
    actual = [
        mean for _, mean in collect_sorted_tuples(fitted_df, "g", "adjusted_mean")
    ]
    assert actual == pytest.approx(values.mean() + effects[:num_groups], abs=1e-12)


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_consecutive_pages_have_no_overlaps_or_gaps(skewed, direction):
    sorted_rows = sorted(
        collect_sorted_tuples(skewed, "moment", "id"), reverse=direction == "desc"
    )
    for offset in (0, 50, 9_950, 10_000, NUM_ROWS - 20, NUM_ROWS):
        page_df = get_sorted_page(
            skewed, "moment", direction, "id", limit=50, offset=offset
        )
        expected = [
            (row_no, row_id) for row_no, (_, row_id) in enumerate(sorted_rows, start=1)
        ][offset : offset + 50]
        assert collect_sorted_tuples(page_df, "row_no", "id") == expected
