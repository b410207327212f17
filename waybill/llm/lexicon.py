"""A weighted lexicon of word stems, trained on labelled texts, that scores a text by its highest-scoring window.

A stem is a word prefix, or a whole word followed by a space. The log-odds of a text are a bias plus the maximum total
stem weight in any sliding window of ``WINDOW_CHARS`` characters. This way a long text neither dilutes abusive content
nor accumulates a high score from isolated matches.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from waybill.llm.arrays import mark_group_starts, expand_group_indices
from waybill.llm.fitting import Weights, minimize_adam, sigmoid

WINDOW_CHARS = 1200

_STEM_LENGTHS = range(4, 10)

# Prior: one stem in _MARKER_ODDS indicates label 1, with roughly one of these fractions of its occurrences positive.
_MARKER_ODDS = 1000
_MARKER_SHARES = (0.7, 0.97)
_MIN_POSTERIOR = 0.02

_STEPS, _RATE, _PENALTY = 150, 0.3, 0.01


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    bias: float


class StemMatcher:
    """Aho-Corasick matcher that finds the given stems in a single pass over each text."""

    def __init__(self, stems: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for stem_id, stem in enumerate(stems):
            self._automaton.add_word(f" {stem}", stem_id)
        self._automaton.make_automaton()

    def find(self, texts: Sequence[str]) -> StemHits:
        matches = [np.zeros((0, 2), int)] * len(texts)
        if len(self._automaton):
            padded_texts = (
                f" {text} " for text in _strip_non_word_chars(texts).to_pylist()
            )
            matches = [
                np.fromiter(self._automaton.iter(text), (int, 2))
                for text in padded_texts
            ]
        text_ids, _ = expand_group_indices(
            np.array([len(text_matches) for text_matches in matches])
        )
        positions, stem_ids = np.concatenate(matches).T
        positions = positions + text_ids * (positions.max(initial=0) + WINDOW_CHARS)
        return StemHits(
            len(texts),
            text_ids,
            stem_ids,
            np.searchsorted(positions, positions + WINDOW_CHARS),
        )


@dataclass(frozen=True)
class StemHits:
    """Ordered stem matches for a batch of texts, each with the index of the first match beyond its window."""

    n_texts: int
    text: np.ndarray
    stem: np.ndarray
    window_end: np.ndarray

    def heaviest(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum window score and the indices of the matches in those windows."""
        prefix_sums = np.concatenate([[0], np.cumsum(weights[self.stem])])
        window_scores = prefix_sums[self.window_end] - prefix_sums[:-1]
        max_scores = np.zeros(self.n_texts)
        np.maximum.at(max_scores, self.text, window_scores)
        starts = np.flatnonzero(window_scores == max_scores[self.text])
        starts = starts[mark_group_starts(self.text[starts])]
        window_ids, offsets = expand_group_indices(self.window_end[starts] - starts)
        return max_scores, starts[window_ids] + offsets


def fit_lexicon(
    texts: Sequence[str], labels: np.ndarray, prior_logit: float
) -> Lexicon:
    """Fit a logistic regression on each text's highest-scoring window.

    Each stem's weight is scaled by the posterior probability that it indicates label 1.
    """
    stems, posterior = _find_candidate_markers(texts, labels)
    if not stems:
        return Lexicon({}, prior_logit)
    hits = StemMatcher(stems).find(texts)

    def compute_gradients(params: Weights) -> Weights:
        magnitude = np.logaddexp(0, params["strength"])
        max_scores, hit_idx = hits.heaviest(posterior * magnitude)
        error = sigmoid(params["bias"] + max_scores) - labels
        magnitude_grad = (
            posterior
            * np.bincount(hits.stem[hit_idx], error[hits.text[hit_idx]], len(stems))
            + _PENALTY * magnitude
        )
        return {
            "strength": magnitude_grad * sigmoid(params["strength"]),
            "bias": error.sum(keepdims=True),
        }

    fitted = minimize_adam(
        {"strength": np.zeros(len(stems)), "bias": np.array([prior_logit])},
        compute_gradients,
        _STEPS,
        _RATE,
    )
    # Quantize to multiples of a power of two so sums are exact and a score does not depend on the rest of its batch.
    weights = np.round(posterior * np.logaddexp(0, fitted["strength"]) * 1024) / 1024
    return Lexicon(
        {stem: weight for stem, weight in zip(stems, weights.tolist()) if weight},
        fitted["bias"].item(),
    )


def _strip_non_word_chars(texts: Sequence[str]) -> pa.Array:
    return pc.replace_substring_regex(
        pa.array(texts, pa.large_string()), r"[^\pL\pM\pN ]+", " "
    )


def _find_candidate_markers(
    texts: Sequence[str], labels: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the stems that may indicate label 1, and the posterior probability of each."""
    words_by_text = pc.split_pattern(_strip_non_word_chars(texts), " ")
    encoded = words_by_text.flatten().dictionary_encode()
    vocab = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    doc_freqs = np.zeros((2, len(vocab)))
    for word_ids, label in zip(
        np.split(encoded.indices.to_numpy(), words_by_text.offsets.to_numpy()[1:-1]),
        labels,
    ):
        doc_freqs[:, np.unique(word_ids)] += [[1 - label], [label]]

    eligible_ids = [np.flatnonzero(lengths >= size) for size in (1, *_STEM_LENGTHS)]
    whole_words = pc.utf8_replace_slice(
        vocab.take(eligible_ids[0]), lengths.max(), lengths.max(), " "
    )
    prefixes = [
        pc.utf8_slice_codeunits(vocab.take(ids), 0, size)
        for size, ids in zip(_STEM_LENGTHS, eligible_ids[1:])
    ]
    stems = pa.concat_arrays([whole_words, *prefixes]).dictionary_encode()
    neg_counts, pos_counts = (
        np.bincount(stems.indices.to_numpy(), freqs[np.concatenate(eligible_ids)])
        for freqs in doc_freqs
    )

    base_rate = (pos_counts.sum() + 1) / (neg_counts.sum() + pos_counts.sum() + 2)
    marker_rates = [base_rate + share * (1 - base_rate) for share in _MARKER_SHARES]
    log_ratios = [
        pos_counts * np.log(rate / base_rate)
        + neg_counts * np.log((1 - rate) / (1 - base_rate))
        for rate in marker_rates
    ]
    posterior = sigmoid(
        np.logaddexp.reduce(log_ratios) - np.log(_MARKER_ODDS * len(marker_rates))
    )
    is_candidate = posterior >= _MIN_POSTERIOR
    return stems.dictionary.filter(is_candidate).to_pylist(), posterior[is_candidate]
