"""Tests for the quality and toxicity classifiers. All spam, insults and obfuscated variants are synthetic."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, prose, read_table_rows, write_corpus
from tests.support import collect_sorted_tuples
from waybill.llm import byte_network, queries
from waybill.llm.deobfuscation import Decoder, fit_char_ngram_model, get_lattice_edges
from waybill.llm.examples import TrainingExamples, sample_examples
from waybill.llm.quality_classifier import fit_quality_classifier, score_quality
from waybill.llm.toxicity import fit_toxicity, score_toxicity
from waybill.sources.folders import literal_rows

INSULTS = ["idiot", "stupid", "moron", "loser"]
EDGE_CASE_ROWS = [
    (None, None),
    (1, ""),
    (2, prose(1)),
    (2, prose(1)),
    (3, "🚲\0" * 100_000),
]


def insulting(seed: int) -> str:
    return " ".join(
        [prose(seed, 30), *random.Random(seed).sample(INSULTS, 2), prose(-seed, 30)]
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    texts = [insulting(seed) if seed % 4 == 0 else prose(seed) for seed in range(200)]
    labels = np.array([float(seed % 4 == 0) for seed in range(200)])
    return fit_toxicity(
        make_documents_df(spark, enumerate(texts)), TrainingExamples(texts, labels)
    )


@pytest.mark.parametrize(
    ("query", "label", "least_accuracy"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, medium_folder, tmp_path, query, label, least_accuracy
):
    labels = read_table_rows(medium_folder, "labels")
    held_out_labels = {
        row["doc_id"]: row[label]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    scores = sorted(query(spark, medium_folder).collect())
    is_correct = [
        row.held_out and row.predicted == held_out_labels[row.doc_id]
        for row in scores
        if row.doc_id in held_out_labels
    ]
    assert np.mean(is_correct) >= least_accuracy and all(
        0 <= row.score <= 1 for row in scores
    )

    flipped_labels = [
        row | {label: 1 - row[label]} if row["doc_id"] in held_out_labels else row
        for row in labels
    ]
    docs_without_metadata = [
        row | {"lang": None, "source": None}
        for row in read_table_rows(medium_folder, "documents")
    ]
    assert (
        sorted(
            query(
                spark,
                write_corpus(
                    tmp_path,
                    documents=docs_without_metadata[::-1],
                    labels=flipped_labels,
                ),
            ).collect()
        )
        == scores
    )


@pytest.mark.parametrize("query", [queries.quality_scores, queries.toxicity_scores])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, tmp_path, query):
    rows = [{"doc_id": 0, "text": None}, {"doc_id": None, "text": "some text"}]
    assert query(spark, write_corpus(tmp_path)).collect() == []
    assert (
        collect_sorted_tuples(
            query(spark, write_corpus(tmp_path, documents=rows)), "score"
        )
        == [(0.5,)] * 2
    )
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=[{"doc_id": 0, "quality": 1, "toxic": 1}]
    )
    assert [row.score for row in query(spark, data_dir).collect()] == pytest.approx(
        [2 / 3] * 2
    )


def test_sampling_respects_row_and_byte_limits_without_truncating_texts(spark):
    docs_df = make_documents_df(
        spark,
        [(doc_id, f"{doc_id:0100}") for doc_id in range(50)]
        + [(0, "later in order"), (None, "no id")],
    )
    label_rows = [
        (0, 0),
        (1, None),
        (1, 7),
        (None, 1),
        (99, 1),
        *((doc_id, 1) for doc_id in range(50)),
    ]
    labels_df = literal_rows(
        spark,
        [{"doc_id": doc_id, "mark": label} for doc_id, label in label_rows],
        "doc_id bigint, mark int",
    )
    assert (
        sample_examples(docs_df, labels_df, "mark").labels.tolist() == [0.5] + [1] * 49
    )
    assert (
        list(map(len, sample_examples(docs_df, labels_df, "mark", max_rows=7).texts))
        == [100] * 7
    )
    assert (
        list(map(len, sample_examples(docs_df, labels_df, "mark", max_bytes=399).texts))
        == [100] * 3
    )


def test_sampling_preserves_minority_class(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "lpad(id, 10, '0') AS text", "int(id < 10) AS mark"
    )
    row_limited = sample_examples(docs_df, docs_df, "mark", max_rows=30)
    assert (
        row_limited.labels.sum(),
        len(row_limited.texts),
        row_limited.oversampling,
    ) == (10, 30, 4990 / 20)
    byte_limited = sample_examples(
        docs_df, docs_df.withColumn("mark", 1 - F.col("mark")), "mark", max_bytes=80
    )
    assert (
        byte_limited.labels.sum(),
        len(byte_limited.texts),
        byte_limited.oversampling,
    ) == (4, 8, 10 / 4990)


def test_toxicity_bias_corrects_for_oversampling(spark):
    texts = [*map(insulting, range(20)), *map(prose, range(20))]
    labels = np.repeat([1.0, 0.0], 20)
    docs_df = make_documents_df(spark, enumerate(texts))
    baseline, oversampled = (
        fit_toxicity(docs_df, TrainingExamples(texts, labels, factor)).lexicon
        for factor in (1, 50)
    )
    assert baseline.weights == oversampled.weights and np.exp(
        baseline.bias - oversampled.bias
    ) == pytest.approx(50)


@pytest.mark.parametrize("size", [4, 191, 192, 193, 381, 382, 1000])
def test_chunks_cover_every_convolution_window(size):
    text = random.Random(size).randbytes(size)
    width = byte_network.FILTER_BYTES
    chunks = byte_network.chunks_of(text).tolist()
    windows = {
        tuple(chunk[start : start + width])
        for chunk in chunks
        for start in range(len(chunk))
    }
    assert all(
        tuple(text[start : start + width]) in windows
        for start in range(size - width + 1)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    texts = [prose(1).encode(), b"BUY NOW!!!"]
    labels = np.array([1.0, 0.0])
    network = byte_network.init_network()
    network["output"] = rng.normal(0, 0.3, network["output"].shape)
    gradients = byte_network.compute_gradients(
        network, list(map(byte_network.chunks_of, texts)), labels
    )

    def compute_loss(name: str, step: np.ndarray) -> float:
        probabilities = byte_network.predict_proba(
            network | {name: network[name] + step}, texts
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in gradients.items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=0.02
        ), name


def test_quality_classifier_scores_full_text_and_handles_edge_case_rows(spark):
    def generate_spam(seed: int, num_words: int = 80) -> str:
        return prose(seed, num_words).upper().replace(" ", "!! ")

    examples = TrainingExamples(
        [*map(prose, range(20)), *map(generate_spam, range(20))],
        np.repeat([1.0, 0.0], 20),
    )
    network = fit_quality_classifier(examples, steps=60)
    docs_df = make_documents_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            (4, prose(30, 20_000)),
            (5, prose(30, 20_000) + generate_spam(31, 60_000)),
        ],
    )
    scored_df = score_quality(
        docs_df.withColumns({"score": F.lit("mine"), "_score": F.lit("mine")}), network
    )
    (
        null_score,
        empty_score,
        original_score,
        duplicate_score,
        _,
        clean_score,
        spam_score,
    ) = (
        row[1] for row in collect_sorted_tuples(scored_df, "doc_id", "score", "_score")
    )
    assert (
        null_score == empty_score
        and original_score == duplicate_score
        and clean_score > 0.5 > spam_score
    )


def test_decoder_reverses_obfuscation_and_preserves_plain_text(toxicity):
    expected_by_input = {
        "You 1d10t, 5tup!d l0$3r!": "you idiot, stupid loser!",
        "m o r o n.\nl.o.s.e.r i-d-i-o-t": "moron.\nloser idiot",
        "stuuuuupid mooorrrooon": "stupid moron",
        "m\u043er\u043en id\u200biot ｌｏｓｅｒ": "moron idiot loser",
        "In 2024, 1 0 5 of 3.14": "in 2024, 1 0 5 of 3.14",
        "": "",
    }
    assert Decoder(toxicity.characters).restore(list(expected_by_input)) == list(
        expected_by_input.values()
    )


@settings(deadline=None, database=None)
@given(st.text("io1|<0. t", min_size=1, max_size=7))
def test_viterbi_finds_minimum_cost_path(toxicity, span):
    def enumerate_paths(start: int):
        if start == len(span):
            return [("", 0.0)]
        edges = get_lattice_edges(span, start)
        return [
            (text + suffix, cost + suffix_cost)
            for length, text, cost in edges
            for suffix, suffix_cost in enumerate_paths(start + length)
        ]

    decoder = Decoder(toxicity.characters)
    path_costs = [
        (text, cost + decoder.cost(text)) for text, cost in enumerate_paths(0)
    ]
    decoded_cost = min(
        cost for text, cost in path_costs if text == decoder.decode(span)
    )
    assert decoded_cost == pytest.approx(min(cost for _, cost in path_costs))


def test_char_ngram_model_is_normalized_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    costs = fit_char_ngram_model(docs_df.coalesce(1))
    assert np.allclose(np.exp(-costs).reshape(-1, 30).sum(axis=1), 1, atol=1e-5)
    assert np.array_equal(costs, fit_char_ngram_model(docs_df.repartition(4)))


def test_detects_obfuscated_toxicity_at_end_of_long_text(spark, toxicity):
    long_text = prose("long", 50_000)
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (4, long_text), (5, f"{long_text} 1d10t, m o r o n")]
    ).withColumn("score", F.lit("mine"))
    scored_df = score_toxicity(docs_df, toxicity, keep_restored=True)
    assert scored_df.count() == 7
    toxic_rows = scored_df.filter("score >= 0.7").collect()
    assert [(row.doc_id, row.restored_text[-12:]) for row in toxic_rows] == [
        (5, "idiot, moron")
    ]
