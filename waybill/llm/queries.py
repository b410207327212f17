"""Predefined reports on a text corpus. Each takes a SparkSession and the directory that contains the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.chat import ChatTemplate, format_segments, join_segments
from waybill.llm.columns import text_bytes
from waybill.llm.decontamination import find_benchmark_items
from waybill.llm.examples import TrainingExamples, is_held_out, sample_examples
from waybill.llm.html_extraction import extract_main_text
from waybill.llm.mixing import mix_sources
from waybill.llm.near_duplicates import find_near_duplicate_groups
from waybill.llm.quality_classifier import fit_quality_classifier, score_quality
from waybill.llm.quality_rules import apply_quality_rules
from waybill.llm.repeated_passages import remove_byte_spans, find_repeated_passages
from waybill.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from waybill.llm.toxicity import fit_toxicity, score_toxicity
from waybill.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from waybill.sources.folders import literal_rows, read_table

GOOD_FROM, TOXIC_FROM = 0.5, 0.7

URL_RULES = (
    {"host": "net", "path": "/", "verdict": BLOCK},
    {"host": "example.net", "path": "/en/", "verdict": ALLOW},
    {"host": "example.com", "path": "/de/", "verdict": BLOCK},
    {"host": "org", "path": "/fr/", "verdict": ALLOW},
)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Resample and shuffle the corpus at its original size, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, folder, DOCUMENTS))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    matches = F.col("matches")
    return find_benchmark_items(
        _read_texts(spark, folder), read_table(spark, folder, BENCHMARK)
    ).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).alias("n_items"),
        F.array_join(matches["item_id"].cast("array<string>"), ",").alias("items"),
        F.array_min(matches["distance"]).alias("least_distance"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being high quality, from a network trained without the held-out labels."""
    texts_df = _read_texts(spark, folder)
    return _select_predictions(
        score_quality(
            texts_df,
            fit_quality_classifier(load_training_examples(texts_df, folder, "quality")),
        ),
        GOOD_FROM,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    rules_df = literal_rows(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, folder, PAGES), rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def chat_digests(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format and re-parse conversations, returning digests to verify that all turns and the loss mask round-trip."""
    parsed_turns = F.col("turns")
    loss_text = F.col("loss_text")
    lines = F.transform(
        parsed_turns,
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return (
        join_segments(format_segments(turns_df, template))
        .withColumns(
            {
                "turns": template.read_turns(F.col("text")),
                "loss_text": template.unescaped(loss_text),
            }
        )
        .select(
            "conv_id",
            F.size(parsed_turns).cast("bigint").alias("n_turns"),
            F.sha2(F.concat_ws("", lines), 256).alias("turns_sha256"),
            F.length(loss_text).cast("bigint").alias("loss_chars"),
            F.sha2(loss_text, 256).alias("loss_sha256"),
            F.length("text").cast("bigint").alias("formatted_chars"),
            "is_valid",
        )
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages_df = extract_main_text(read_table(spark, folder, PAGES))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality rule metrics and whether it passes the filter."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated_df = apply_quality_rules(_read_texts(spark, folder))
    return evaluated_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_lines", "removed_chars"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component (Hamming distance <= 2)."""
    groups_df = find_near_duplicate_groups(
        _read_texts(spark, folder), shingle_words=3, radius=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document duplicates earlier 100-byte substrings, with a digest of the remaining bytes."""
    spans = F.col("repeated_spans")
    removed_byte_count = F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_passages(_read_texts(spark, folder), min_bytes=100).select(
        "doc_id",
        F.length(text_bytes()).cast("bigint").alias("n_bytes"),
        removed_byte_count.alias("n_removed"),
        F.size(spans).cast("bigint").alias("n_spans"),
        F.sha2(remove_byte_spans(text_bytes(), spans), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of being toxic, from a model trained without the held-out labels."""
    texts_df = _read_texts(spark, folder)
    model = fit_toxicity(texts_df, load_training_examples(texts_df, folder, "toxic"))
    return _select_predictions(score_toxicity(texts_df, model), TOXIC_FROM)


def load_training_examples(
    documents_df: DataFrame, folder: str, label_col: str
) -> TrainingExamples:
    """Return a bounded sample of the documents labeled in ``folder``, excluding the held-out set."""
    return sample_examples(
        documents_df,
        read_table(documents_df.sparkSession, folder, LABELS).filter(~is_held_out()),
        label_col,
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOCUMENTS).select("doc_id", "text")


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
