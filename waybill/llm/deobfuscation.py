"""Restore text obfuscated by leetspeak, inserted separators or repeated letters, using a noisy channel model.

Each candidate decoding of a text span is a path through a lattice. The cost of a path is the channel cost of its
edits plus the cost of its characters under an n-gram language model, and Viterbi decoding finds the lowest-cost path.
The language model is fitted on the whole corpus, so it favors the spellings used in that corpus.
"""

from __future__ import annotations

import re
import string
import unicodedata
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.columns import text_bytes

# Maps digits, symbols and Cyrillic homoglyphs to the letters they can represent.
CHAR_SUBSTITUTIONS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
    "()": "o",
    "/\\": "a",
    "\\/": "v",
    "|<": "k",
    "|-|": "h",
    "|_|": "u",
    "а": "a",
    "е": "e",
    "о": "o",
    "р": "p",
    "с": "c",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
}
# Characters inserted between letters. The last four are the soft hyphen and the zero-width characters.
SEPARATORS = " *-._~\u00ad\u200b\u200c\u200d"

# Channel costs, in nats. An edit costs less when it is part of a repeating pattern, where obfuscation is more likely.
_SUBSTITUTION_COST = 2.0
_SEPARATOR, _SEPARATOR_IN_SERIES = 5.0, 0.5
_REPEAT, _REPEAT_IN_SERIES = 6.0, 0.3

# The vocabulary has one symbol per letter a-z and one per remaining character class, so the model size is fixed.
NGRAM_ORDER = 4
_OTHER_LETTER, _DIGIT, _MARK, _SPACE, _SYMBOLS = range(26, 31)
_NUM_CONTEXTS = _SYMBOLS ** (NGRAM_ORDER - 1)
_LOWER_ORDER_WEIGHT = 0.02

_ROWS_AT_ONCE, _BYTES_AT_ONCE = 256, 1 << 21
_REMEMBERED_STRETCHES = 1 << 16
_LONGEST_REMEMBERED = 64

# Only spans that look obfuscated are decoded: runs of space-separated characters, or words with a substitute next to
# a letter, an embedded separator or a tripled letter. All other text skips decoding.
_SUBSTITUTE_PATTERN = "|".join(map(re.escape, CHAR_SUBSTITUTIONS))
_TRAILING_SUBSTITUTE_PATTERN = "|".join(
    re.escape(substitute) for substitute in CHAR_SUBSTITUTIONS if substitute != "!"
)
_TRIPLE_LETTER_PATTERN = "|".join(letter * 3 for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"(?:{_SUBSTITUTE_PATTERN})[a-z]|[a-z](?:{_TRAILING_SUBSTITUTE_PATTERN})|\w[{re.escape(SEPARATORS.strip(' '))}]\w|{_TRIPLE_LETTER_PATTERN}"
_OBFUSCATED_SPAN_PATTERN = (
    rf"(?:^|\s)\S \S(?: \S)+(?:[\s[:punct:]]|$)|\S*(?:{_OBFUSCATION_PATTERN})\S*"
)
_LETTER = re.compile("[a-z]")


def _build_symbol_table() -> bytes:
    """Build a translation table from a character's leading UTF-8 byte to its model symbol."""
    table = bytearray(
        [_MARK] * 0xC3 + [_OTHER_LETTER] * (0xF0 - 0xC3) + [_MARK] * (0x100 - 0xF0)
    )
    table["€".encode()[0]] = _MARK
    for symbol, letter in enumerate(string.ascii_lowercase):
        table[ord(letter)] = table[ord(letter.upper())] = symbol
    for class_symbol, chars in ((_DIGIT, string.digits), (_SPACE, string.whitespace)):
        for char in chars:
            table[ord(char)] = class_symbol
    return bytes(table)


_BYTE_TO_SYMBOL = _build_symbol_table()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _encode_symbols(text: bytes) -> bytes:
    return text.translate(_BYTE_TO_SYMBOL, _CONTINUATION_BYTES)


def fit_char_ngram_model(documents: DataFrame) -> np.ndarray:
    """Fit a character n-gram model on the full ``text`` column and return each symbol's cost in nats per context.

    Each task pre-aggregates its counts, so at most ``30 ** NGRAM_ORDER`` rows are shuffled per task or collected to
    the driver. Null texts are treated as empty. Without any text, all symbols have the same cost.
    """
    partial_counts = documents.select(text_bytes().alias("bytes")).mapInArrow(
        _count_ngrams, "gram bigint, n bigint"
    )
    totals = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["n"].to_numpy()
    return _compute_smoothed_costs(counts.reshape((_SYMBOLS,) * NGRAM_ORDER))


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    padding = b" " * (NGRAM_ORDER - 1)
    for batch in batches:
        for row_offset in range(0, len(batch), _ROWS_AT_ONCE):
            texts = batch["bytes"].slice(row_offset, _ROWS_AT_ONCE).to_pylist()
            symbols = np.frombuffer(
                _encode_symbols(padding.join([b"", *texts, b""])), np.uint8
            )
            for start in range(0, len(symbols) - NGRAM_ORDER + 1, _BYTES_AT_ONCE):
                block = symbols[start : start + _BYTES_AT_ONCE + NGRAM_ORDER - 1]
                ngram_ids = block.astype(np.int32)
                for offset in range(1, NGRAM_ORDER):
                    ngram_ids = ngram_ids[:-1] * _SYMBOLS + block[offset:]
                counts += np.bincount(ngram_ids, minlength=len(counts))
    observed_ids = np.flatnonzero(counts)
    yield pa.record_batch({"gram": observed_ids, "n": counts[observed_ids]})


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Convert counts to costs with Witten-Bell smoothing. Contexts stop at a space, so words decode independently."""
    probs = np.full(_SYMBOLS, 1 / _SYMBOLS)
    for order in range(1, NGRAM_ORDER + 1):
        ngram_counts = counts.sum(axis=tuple(range(NGRAM_ORDER - order)))
        total = ngram_counts.sum(axis=-1, keepdims=True)
        backoff_weight = (
            (ngram_counts > 0).sum(axis=-1, keepdims=True)
            + 1
            + _LOWER_ORDER_WEIGHT * total
        )
        crosses_space = (np.indices(total.shape)[1:-1] == _SPACE).any(axis=0)
        probs = np.where(
            crosses_space,
            probs,
            (ngram_counts + backoff_weight * probs) / (total + backoff_weight),
        )
    return -np.log(probs).astype(np.float32).ravel()


def get_lattice_edges(span: str, pos: int) -> list[tuple[int, str, float]]:
    """Return the outgoing lattice edges at ``pos`` as (characters consumed, restored text, channel cost) tuples."""
    char = span[pos]
    edges = [(1, char, 0.0)]
    for size in range(1, min(3, len(span) - pos) + 1):
        edges += [
            (size, letter, _SUBSTITUTION_COST)
            for letter in CHAR_SUBSTITUTIONS.get(span[pos : pos + size], "")
        ]
    if pos and char == span[pos - 1]:
        edges.append(
            (
                1,
                "",
                (
                    _REPEAT_IN_SERIES
                    if char * 3 in span[max(pos - 2, 0) : pos + 2]
                    else _REPEAT
                ),
            )
        )
    elif char in SEPARATORS and 0 < pos < len(span) - 1:
        in_series = char in (span[max(pos - 2, 0) : pos - 1], span[pos + 2 : pos + 3])
        edges.append((1, "", _SEPARATOR_IN_SERIES if in_series else _SEPARATOR))
    return edges


class Decoder:
    """Viterbi decoder that deobfuscates text using a model from ``fit_char_ngram_model``."""

    def __init__(self, model: np.ndarray) -> None:
        self._costs = memoryview(model)
        self._decode_once = lru_cache(_REMEMBERED_STRETCHES)(self.decode)

    def restore(self, texts: Sequence[str]) -> list[str]:
        """Return the most likely decoding of each full text, lowercased and NFKC-normalized. Numbers are preserved."""
        lowercased = pa.array(
            [unicodedata.normalize("NFKC", text).lower() for text in texts],
            pa.large_string(),
        )
        restored = []
        # The text is already lowercase, so an uppercase letter is a safe span delimiter.
        for delimited in pc.replace_substring_regex(
            lowercased, _OBFUSCATED_SPAN_PATTERN, r"X\0X"
        ).to_pylist():
            parts = delimited.split("X")
            parts[1::2] = map(self._restore_stretch, parts[1::2])
            restored.append("".join(parts))
        return restored

    def _restore_stretch(self, span: str) -> str:
        decode = self._decode_once if len(span) <= _LONGEST_REMEMBERED else self.decode
        return decode(span) if _LETTER.search(span) else span

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span, treating it as surrounded by spaces."""
        trellis = {0: {_SPACE: (0.0, None)}}
        for pos in range(len(span)):
            states = trellis.pop(pos)
            for size, restored, channel_cost in get_lattice_edges(span, pos):
                next_states = trellis.setdefault(pos + size, {})
                symbols = _encode_symbols(restored.encode())
                for context, (cost, path) in states.items():
                    context, cost = self.advance(context, cost + channel_cost, symbols)
                    if context not in next_states or cost < next_states[context][0]:
                        next_states[context] = (cost, (path, restored))
        final_states = trellis[len(span)]
        _, path = final_states[
            min(
                final_states,
                key=lambda context: self.advance(
                    context, final_states[context][0], _encode_symbols(b" ")
                )[1],
            )
        ]
        backtrace = []
        while path:
            path, restored = path
            backtrace.append(restored)
        return "".join(reversed(backtrace))

    def advance(self, context: int, cost: float, symbols: bytes) -> tuple[int, float]:
        """Return the updated context and cumulative cost after consuming ``symbols``."""
        for symbol in symbols:
            ngram_id = context * _SYMBOLS + symbol
            context = ngram_id % _NUM_CONTEXTS
            cost = cost + self._costs[ngram_id]
        return context, cost

    def cost(self, text: str) -> float:
        """Return the language model's negative log-likelihood of a text, treating it as surrounded by spaces."""
        return self.advance(_SPACE, 0.0, _encode_symbols(f"{text} ".encode()))[1]
