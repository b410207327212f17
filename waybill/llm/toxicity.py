"""Obfuscation-resistant toxicity scoring: each text is deobfuscated before it is scored."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from waybill.llm.columns import sanitize_utf8, with_python_columns
from waybill.llm.deobfuscation import Decoder, fit_char_ngram_model
from waybill.llm.examples import TrainingExamples
from waybill.llm.fitting import sigmoid
from waybill.llm.lexicon import Lexicon, StemMatcher, fit_lexicon


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size character n-gram model and a lexicon whose size is bounded by the training sample limits."""

    characters: np.ndarray
    lexicon: Lexicon


def fit_toxicity(documents_df: DataFrame, examples: TrainingExamples) -> ToxicityModel:
    """Fit the character n-gram model on all of ``documents_df`` and the lexicon on the deobfuscated ``examples``.

    The bias is corrected for oversampling, so scores are calibrated to the true class distribution. Unless the
    examples contain both classes, the lexicon is empty and every text gets the prior probability.
    """
    char_model = fit_char_ngram_model(documents_df)
    if not examples.has_both_labels:
        return ToxicityModel(char_model, Lexicon({}, examples.prior_logit))
    lexicon = fit_lexicon(
        Decoder(char_model).restore(examples.texts),
        examples.labels,
        examples.prior_logit,
    )
    return ToxicityModel(
        char_model,
        Lexicon(lexicon.weights, lexicon.bias - math.log(examples.oversampling)),
    )


def score_toxicity(
    documents_df: DataFrame, model: ToxicityModel, keep_restored: bool = False
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and optionally the deobfuscated ``restored_text``.

    Null and empty texts get the lowest score, and long texts are not truncated. The score depends only on ``text``,
    so identical texts get identical scores. Empty input produces an empty result.
    """
    broadcast_model = documents_df.sparkSession.sparkContext.broadcast(
        (model.characters, model.lexicon.weights)
    )
    bias = model.lexicon.bias

    def make_scorer() -> Callable[[list[str]], Iterable[tuple]]:
        char_model, stem_weights = broadcast_model.value
        decoder = Decoder(char_model)
        matcher = StemMatcher(list(stem_weights))
        weights = np.array(list(stem_weights.values()))

        def score_batch(texts: list[str]) -> Iterable[tuple]:
            restored_texts = decoder.restore(texts)
            scores = sigmoid(bias + matcher.find(restored_texts).heaviest(weights)[0])
            return zip(scores, restored_texts) if keep_restored else zip(scores)

        return score_batch

    schema = "score double, restored_text string" if keep_restored else "score double"
    return with_python_columns(documents_df, [sanitize_utf8()], schema, make_scorer)
