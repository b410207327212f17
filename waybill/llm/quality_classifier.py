"""Document-level quality scoring using the convolutional network in ``byte_network``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from waybill.llm import byte_network
from waybill.llm.columns import text_bytes, with_python_columns
from waybill.llm.examples import TrainingExamples
from waybill.llm.fitting import Weights


def fit_quality_classifier(
    examples: TrainingExamples, steps: int = 500, seed: int = 0
) -> Weights:
    """Train a small network (a few thousand weights) with class balancing.

    Unless the examples contain both labels, the network predicts their prior probability for every text, or 0.5 if
    there are no examples.
    """
    if not examples.has_both_labels:
        return byte_network.init_network(examples.prior_logit, seed)
    texts = [text.encode() for text in examples.texts]
    return byte_network.train(
        byte_network.init_network(seed=seed), texts, examples.labels, steps, seed
    )


def score_quality(
    documents: DataFrame, network: Weights, output_col: str = "score"
) -> DataFrame:
    """Add a column with the probability that ``text`` is high quality, rounded to nine decimal places.

    Null text is scored as an empty string, and long text is not truncated. Scores are deterministic and depend only
    on ``text``. Empty input returns an empty result.
    """

    def score_batch(texts: list[bytes]) -> Iterable[tuple[float]]:
        return zip(byte_network.predict_proba(network, texts).round(9))

    return with_python_columns(
        documents, [text_bytes()], f"`{output_col}` double", lambda: score_batch
    )
