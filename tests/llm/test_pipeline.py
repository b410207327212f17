import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import prose, write_corpus
from tests.support import collect_sorted_tuples
from waybill.llm.near_duplicates import simhash
from waybill.llm.tables import DOCUMENTS
from waybill.session import materialize
from waybill.sources.folders import literal_rows, read_table

PASSAGE = prose("passage", 60)
ITEM = prose("item", 14)
LONG = prose("long", 5000)

# Synthetic documents: 40 clean and 20 low-quality, then one test case for each later stage.
TEXTS = {
    doc_id: prose(doc_id) if doc_id < 40 else prose(doc_id).upper().replace(" ", "!! ")
    for doc_id in range(60)
}
TEXTS |= {
    100: LONG,
    101: LONG,
    102: f"{LONG} More.",
    110: f"{prose(110)} {PASSAGE}",
    111: f"{PASSAGE} {prose(111)}",
}
TEXTS |= {112: PASSAGE, 120: f"{prose(120)} {ITEM}"}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            {
                "doc_id": doc_id,
                "text": text,
                "source": f"s{doc_id % 2}",
                "n_chars": len(text),
            }
            for doc_id, text in TEXTS.items()
        ],
        labels=[
            {"doc_id": doc_id, "quality": int(doc_id < 40)} for doc_id in range(60)
        ],
        benchmark=[{"item_id": 1, "text": ITEM}],
    )


def test_each_stage_drops_expected_documents_and_preserves_clean_ones(spark, folder):
    assert (
        (simhash(TEXTS[100].encode()) ^ simhash(TEXTS[102].encode())) % 2**64
    ).bit_count() <= 2
    docs_df, current_texts, dropped_ids = (
        read_table(spark, folder, DOCUMENTS),
        TEXTS,
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == list(DOCUMENTS.types.items())
        previous_texts, current_texts = current_texts, dict(
            collect_sorted_tuples(docs_df, "doc_id", "text")
        )
        dropped_ids.append(sorted(previous_texts.keys() - current_texts.keys()))
    assert dropped_ids == [list(range(40, 60)), [101, 102], [112], [120]]
    assert {
        doc_id: text for doc_id, text in current_texts.items() if text != TEXTS[doc_id]
    } == {111: f" {prose(111)}"}
    assert docs_df.filter("n_chars != length(text)").isEmpty()
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_tuples(corpus_pipeline.mix_by_source(spark, docs_df, folder))


@pytest.mark.parametrize(
    ("stage", "row_counts"),
    [
        (corpus_pipeline.keep_good_documents, (2, 4)),
        (corpus_pipeline.keep_one_of_each_group, (2,)),
        (corpus_pipeline.cut_repeated_passages, (4,)),
        (corpus_pipeline.drop_benchmark_leaks, (4,)),
        (corpus_pipeline.mix_by_source, range(1, 1000)),
    ],
)
def test_stage_handles_edge_case_rows_and_column_name_conflicts(
    spark, folder, stage, row_counts
):
    edge_case_rows = [
        {},
        {"doc_id": 200, "text": ""},
        *[{"doc_id": 201, "text": LONG}] * 2,
    ]
    docs_df = literal_rows(spark, edge_case_rows, DOCUMENTS.schema)
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("score", "fingerprint", "repeated_spans", "matches", "copy_no")
    }
    result = stage(spark, docs_df.withColumns(conflicting_columns), folder).collect()
    assert len(result) in row_counts and {tuple(row[:5]) for row in result} <= set(
        map(tuple, docs_df.collect())
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
