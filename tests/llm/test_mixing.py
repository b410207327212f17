import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import write_corpus
from tests.support import collect_sorted_tuples
from waybill.llm import queries
from waybill.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from waybill.sources.folders import literal_rows


def reference_poisson_quantile(mean: float, probability: float) -> int:
    count, cdf = 0, math.exp(-mean)
    while cdf < probability:
        count += 1
        cdf += math.exp(count * math.log(mean) - mean - math.lgamma(count + 1))
    return count


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus of equal-length texts: about 90% "web", about 10% with a null source, and four "rare"."""
    source_expr = (
        "CASE WHEN id < 4 THEN 'rare' WHEN id % 10 > 0 THEN 'web' END AS source"
    )
    return spark.range(10_000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", source_expr
    )


def test_poisson_quantile_inverts_cdf(spark):
    cases = [
        (mean, probability)
        for mean in (0.0, 0.01, 1.0, 7.5, 140.0, 20_000.0)
        for probability in (1e-9, 0.3, 0.5, 0.999999)
    ]
    cases_df = literal_rows(
        spark,
        [{"mean": mean, "p": probability} for mean, probability in cases],
        "mean double, p double",
    )
    actual = collect_sorted_tuples(
        cases_df.withColumn("count", poisson_quantile(F.col("mean"), F.col("p")))
    )
    assert actual == [(*case, reference_poisson_quantile(*case)) for case in cases]


def test_mix_matches_source_weights_and_is_globally_shuffled(corpus):
    mixed_rows = mix_sources(
        corpus, {"web": 2, None: 1, "rare": 1, "absent": 5}, scale=2
    ).collect()
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 10_000, None: 5000, "rare": 5000}, rel=0.05
    )
    assert [row.shuffle_key for row in mixed_rows] == sorted(
        row.shuffle_key for row in mixed_rows
    )
    assert Counter(row.source for row in mixed_rows[:2000]) == pytest.approx(
        {"web": 1000, None: 500, "rare": 500}, rel=0.15
    )
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert {(row.doc_id, row.copy_no) for row in mixed_rows} == {
        (doc_id, copy_no)
        for doc_id in copy_counts
        for copy_no in range(copy_counts[doc_id])
    }


def test_mix_depends_on_seed_but_not_on_partitioning(corpus, no_broadcasts):
    baseline = mix_sources(corpus).collect()
    assert (
        baseline
        == mix_sources(corpus.repartition(7)).collect()
        != mix_sources(corpus, seed=1).collect()
    )


def test_shares_are_proportional_to_a_power_of_source_size(spark):
    rows = [
        {"source": "a", "text": "x" * 8},
        {"source": "a", "text": None},
        {"source": "", "text": ""},
    ]
    rates_df = compute_sampling_rates(
        literal_rows(spark, rows, "source string, text string")
    )
    assert collect_sorted_tuples(rates_df) == [
        ("", 1, 0.25, 2.5),
        ("a", 9, 0.75, 7.5 / 9),
    ]


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [{}, {}, {"doc_id": 1, "text": "x" * 2_000_000, "source": "unnamed"}]
    colliding_columns = {
        name: F.lit("mine") for name in ("rate", "_rate", "_source", "size", "copy_no")
    }
    docs_df = literal_rows(
        spark, rows, "doc_id bigint, text string, source string"
    ).withColumns(colliding_columns)
    mixed_rows = mix_sources(docs_df, {None: 1}, scale=1e-4).collect()
    assert {
        (row.text, row.rate, row["_rate"], row["_source"]) for row in mixed_rows
    } == {(None, "mine", "mine", "mine")}
    assert set(Counter(row.copy_no for row in mixed_rows).values()) == {2}
    assert mix_sources(docs_df, {}).collect() == []
    with pytest.raises(ValueError):
        mix_sources(docs_df, {"a": -1})


def test_handles_empty_input(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path)).collect() == []
