"""Draw a size-bounded sample of labelled texts for training a classifier."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from waybill.llm.columns import sanitize_utf8
from waybill.session import materialize, materialize_with_metrics
from waybill.sources.folders import literal_rows


@dataclass(frozen=True)
class TrainingExamples:
    """Deduplicated full texts, each with its fraction of positive labels.

    ``oversampling`` is the sampling rate of positive documents (label 1) divided by that of negative ones (label 0).
    """

    texts: list[str]
    labels: np.ndarray
    oversampling: float = 1.0

    @property
    def prior_logit(self) -> float:
        """The smoothed prior log-odds of the positive class, or 0 if there are no examples."""
        return float(np.log((self.labels.sum() + 1) / ((1 - self.labels).sum() + 1)))

    @property
    def has_both_labels(self) -> bool:
        return bool((self.labels > 0.5).any() and (self.labels < 0.5).any())


def is_held_out() -> Column:
    """Return true for the third of ``doc_id`` values held out for evaluation. Null IDs are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_examples(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_rows: int = 6000,
    max_bytes: int = 16 << 20,
) -> TrainingExamples:
    """Collect up to ``max_rows`` labelled documents, untruncated, with at most ``max_bytes`` of text in total.

    If the data exceeds these limits, the sample is stratified so that the minority class stays represented: each
    class gets half of the rows plus any quota the other leaves unused. Sampling is based on a hash of ``doc_id`` and
    does not depend on partitioning.

    Rows of ``labels`` are ignored if they have a null ID, no matching document, or a ``label`` other than 0 or 1.
    Conflicting labels for the same ID or text are averaged. Null texts are treated as empty. If an ID has several
    texts, the first in sort order is used.
    """
    is_positive = F.col("label") > 0.5
    labelled_df, (num_positives, num_negatives) = materialize_with_metrics(
        labels.filter(F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id")),
        F.count_if(is_positive),
        F.count_if(~is_positive),
    )
    positive_quota = min(num_positives, max(max_rows // 2, max_rows - num_negatives))
    positives_df = labelled_df.filter(is_positive).orderBy("draw").limit(positive_quota)
    negatives_df = (
        labelled_df.filter(~is_positive)
        .orderBy("draw")
        .limit(max_rows - positive_quota)
    )
    candidates_df = materialize(
        documents.select("doc_id", "text")
        .join(F.broadcast(positives_df.unionByName(negatives_df)), "doc_id")
        .groupBy("draw")
        .agg(F.min(sanitize_utf8()).alias("text"), F.avg("label").alias("label"))
    )
    sizes_df = candidates_df.select(
        "draw", is_positive.alias("is_one"), F.octet_length("text").alias("size")
    )
    selected = _select_round_robin(sorted(sizes_df.collect()), max_bytes)
    selected_keys_df = literal_rows(
        documents.sparkSession, [row.asDict() for row in selected], "draw bigint"
    )
    labels_by_text: dict[str, list[float]] = {}
    for row in (
        candidates_df.join(F.broadcast(selected_keys_df), "draw").toArrow().to_pylist()
    ):
        labels_by_text.setdefault(row["text"], []).append(row["label"])
    texts = sorted(labels_by_text)
    sampled_positives = sum(row.is_one for row in selected)
    sampled_negatives = len(selected) - sampled_positives
    oversampling = (
        sampled_positives * num_negatives / (sampled_negatives * num_positives)
        if sampled_positives and sampled_negatives
        else 1.0
    )
    return TrainingExamples(
        texts, np.array([np.mean(labels_by_text[text]) for text in texts]), oversampling
    )


def _select_round_robin(candidates: list[Row], remaining_bytes: int) -> list[Row]:
    """Select candidates alternately from each class, skipping any that do not fit in ``remaining_bytes``."""
    pairs = zip_longest(
        *(
            [row for row in candidates if row.is_one == is_positive]
            for is_positive in (True, False)
        )
    )
    selected = []
    for row in filter(None, chain.from_iterable(pairs)):
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size
    return selected
