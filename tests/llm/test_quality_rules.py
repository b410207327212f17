import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    prose,
    run_corpus_sql,
    uses_python_udf,
    read_table_rows,
    write_corpus,
)
from tests.support import assert_df_equal, collect_sorted_tuples
from waybill.crosscheck import load_reference_sql
from waybill.llm import queries
from waybill.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    first_failed_line_rule,
)

# Synthetic lines mapped to the first rule each one fails, or None if it passes.
LINE_RULE_CASES = {
    "Home | News | Contact": "navigation",
    "Start > Shop > Shoes.": "navigation",
    "We use COOKIES on this site.": "boilerplate",
    "Read more": "punctuation",
    "BUY!!! NOW!!! $$$ ### CHEAP!!!": "punctuation",
    "He said, “stop.”": None,
    "No.": None,
    "これは文です。": None,
    "The list has these items:": None,
    f"{prose(1, 60)} The privacy policy was amended.": None,
}


def test_reports_first_failed_line_rule(spark):
    result_df = make_documents_df(spark, enumerate(LINE_RULE_CASES)).select(
        "text", first_failed_line_rule(F.col("text"), QualityRules())
    )
    assert dict(result_df.collect()) == LINE_RULE_CASES


def test_removes_failing_lines_then_rejects_documents_that_lose_over_half_their_text(
    spark,
):
    clean_text = prose(2)
    texts = [f"Home | News | Contact\n{clean_text}\n\nRead more"]
    texts += [
        f"{clean_text}\n{'x' * (len(clean_text) + length_delta)}"
        for length_delta in (-1, 0)
    ]
    result_df = apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        result_df, "doc_id", "clean_text", "n_removed_lines", "kept"
    ) == [
        (0, clean_text + "\n", 2, True),
        (1, clean_text, 1, True),
        (2, clean_text, 1, False),
    ]


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_rule_verdicts_match_reference_sql(spark, medium_folder, tmp_path, tables):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é🚲",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\x0b",
        "\xa0",
        "\u2028",
        "#",
        ".",
        " | ",
        "a b a ",
    ]
    texts = [
        None,
        "",
        " \n",
        "a b c",
        "a a a a",
        *LINE_RULE_CASES,
        prose(3, 49),
        prose(3, 50),
        prose(4, 30_000) * 2,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(300)]
    rows = (
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
        if tables == "odd"
        else []
    )
    folder = (
        medium_folder if tables == "sample" else write_corpus(tmp_path, documents=rows)
    )
    assert_df_equal(
        queries.rule_verdicts(spark, folder),
        run_corpus_sql(load_reference_sql("rule_verdicts"), folder),
    )


def test_rule_verdicts_agree_with_quality_labels(spark, medium_folder):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(medium_folder, "labels")
    }
    rows = (
        queries.rule_verdicts(spark, medium_folder).filter("NOT base_failed").collect()
    )
    agreement = [row.kept == labels[row.doc_id] for row in rows if row.doc_id in labels]
    assert sum(agreement) > 0.98 * len(agreement)


def test_handles_duplicate_rows_and_column_name_conflicts_without_python_udfs(spark):
    docs_df = make_documents_df(spark, [(None, prose(5))] * 2).withColumns(
        {name: F.lit("mine") for name in ("KEPT", "_n_words")}
    )
    result_df = apply_quality_rules(docs_df.withColumn("n_words", F.lit("mine")))
    assert (
        collect_sorted_tuples(result_df, "n_words", "kept", "_n_words")
        == [(80, True, "mine")] * 2
    )
    assert not uses_python_udf(result_df)
