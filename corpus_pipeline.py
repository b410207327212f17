"""Build a training mix from raw documents: quality filtering, two deduplication passes, decontamination and mixing.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.decontamination import drop_contaminated
from waybill.llm.mixing import mix_sources
from waybill.llm.near_duplicates import drop_near_duplicates
from waybill.llm.quality_classifier import fit_quality_classifier, score_quality
from waybill.llm.queries import GOOD_FROM, load_training_examples
from waybill.llm.repeated_passages import remove_repeated_passages
from waybill.llm.tables import BENCHMARK, DOCUMENTS
from waybill.session import new_run_dir
from waybill.sources.folders import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If there are no usable labels, all documents are kept.

    The full text is scored, with null treated as empty. Duplicate rows are all kept or all dropped. Extra columns
    are dropped.
    """
    docs = docs.select(DOCUMENTS.columns)
    scored_df = score_quality(
        docs, fit_quality_classifier(load_training_examples(docs, sf_dir, "quality"))
    )
    return scored_df.filter(F.col("score") >= GOOD_FROM).select(DOCUMENTS.columns)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the single row with the smallest id from each cluster of near duplicates, including exact duplicates.

    Texts with no words form one cluster, and null ids sort last. Extra columns are dropped.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENTS.columns), shingle_words=3, radius=2
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that occur earlier in the corpus, and drop documents left with no words.

    ``n_chars`` is recomputed for modified rows. Rows with nothing to remove, such as null and empty texts, are
    unchanged. Null ids sort last, and duplicate rows get the same edits. Extra columns are dropped.
    """
    is_unchanged = F.size("repeated_spans") == 0
    return (
        remove_repeated_passages(docs.select(DOCUMENTS.columns), min_bytes=100)
        .filter(is_unchanged | F.col("text").rlike(r"\S"))
        .withColumn(
            "n_chars",
            F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text")),
        )
        .select(DOCUMENTS.columns)
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept. Extra columns are dropped."""
    return drop_contaminated(
        docs.select(DOCUMENTS.columns), read_table(spark, sf_dir, BENCHMARK)
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample so that each source's share is proportional to the square root of its size, then shuffle the rows.

    Null is treated as its own source, and duplicate rows are sampled identically. Extra columns are dropped.
    """
    return mix_sources(docs.select(DOCUMENTS.columns))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty mix.

    Each stage's output is checkpointed to the shared directory, so losing an executor only requires recomputing
    the current stage.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    run_dir = new_run_dir(spark)
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs
