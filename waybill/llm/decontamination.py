"""Detect benchmark contamination in a corpus, tolerating word substitutions, insertions and deletions.

An item that allows ``k`` edits is split into ``k + 1`` segments. Any passage within ``k`` edits must contain at least
one segment unchanged, so a single exact-match pass finds every candidate. The words around each hit are then verified
with Myers' bit-parallel edit distance. The benchmark is broadcast in size-bounded blocks, so the search itself does
not shuffle the corpus.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import pairwise

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.llm.columns import (
    sanitize_utf8,
    text_bytes,
    unique_column_name,
    with_python_columns,
)
from waybill.operators.joins import join_lookup
from waybill.session import materialize

_MATCHES_TYPE = "array<struct<item_id: bigint, distance: int>>"

# Kana and Han are written without spaces, so each character is tokenized as a word.
_UNSPACED_SCRIPT_PATTERN = r"[\p{Hiragana}\p{Katakana}\p{Han}]"
_NON_WORD_PATTERN = r"[^\pL\pM\pN]"


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.25,
    min_words: int = 5,
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Add ``matches``, a sorted array of ``item_id`` and minimum edit ``distance`` for each item found in ``text``.

    Texts are compared word by word, ignoring case and punctuation. An item of ``n`` words matches any passage within
    ``n * error_rate`` word edits. Items shorter than ``min_words`` words never match, since they are common phrases
    rather than evidence of leakage. The corpus is scanned once per ``block_bytes`` of benchmark text. For blocks
    after the first, only the hits are materialized and then joined back on a hash of the text.

    Null and empty texts match nothing, and long texts are searched in full. IDs may be null or duplicated; a
    duplicate item is reported once. An empty benchmark matches nothing, and an empty corpus gives an empty result.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be at least 0 and below 1, and min_words positive"
        )
    key_col = unique_column_name(documents, "key")
    hits_col = unique_column_name(documents, "found")
    text_hash = F.sha2(text_bytes(), 256).alias(key_col)

    def with_matches(df: DataFrame, block: list[tuple[int | None, str]]) -> DataFrame:
        make_batch_fn = partial(
            _make_search_fn,
            df.sparkSession.sparkContext.broadcast(block),
            error_rate,
            min_words,
        )
        return with_python_columns(
            df, [sanitize_utf8()], f"matches {_MATCHES_TYPE}", make_batch_fn
        )

    def materialize_hits(block: list[tuple[int | None, str]]) -> DataFrame:
        return materialize(
            with_matches(documents, block).select(
                text_hash, F.explode("matches").alias(hits_col)
            )
        )

    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    first_block, df = next(blocks, []), documents.withColumn(
        hits_col, F.lit(None).cast(_MATCHES_TYPE)
    )
    if hit_dfs := list(map(materialize_hits, blocks)):
        lookup_df = materialize(
            reduce(DataFrame.unionByName, hit_dfs)
            .groupBy(key_col)
            .agg(F.collect_set(hits_col).alias(hits_col))
        )
        df = join_lookup(documents.select("*", text_hash), lookup_df, [key_col])
    matches = F.sort_array(F.array_union("matches", F.coalesce(hits_col, F.array())))
    return (
        with_matches(df, first_block)
        .withColumn("matches", matches)
        .drop(key_col, hits_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows with no benchmark match, unchanged. ``options`` are passed to ``find_benchmark_items``."""
    nested_df = documents.select("text", F.struct("*").alias("row"))
    return (
        find_benchmark_items(nested_df, benchmark, **options)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )


def normalize_texts(texts: Sequence[str]) -> list[str]:
    """Normalize each text to case-folded words with a single space before, between and after them."""
    casefolded = pa.array(
        [f" {unicodedata.normalize('NFKC', text).casefold()} " for text in texts],
        pa.large_string(),
    )
    spaced = pc.replace_substring_regex(casefolded, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return pc.replace_substring_regex(
        spaced, rf"{_NON_WORD_PATTERN}{{2,}}|[^\pL\pM\pN ]", " "
    ).to_pylist()


def min_substring_edit_distance(pattern: Sequence[str], text: Iterable[str]) -> int:
    """Return the minimum edit distance between a pattern and any substring of a text (Myers, 1999).

    The bit vectors ``vp`` and ``vn`` mark vertical deltas of +1 and -1 in the current column of the distance matrix.
    ``hp`` and ``hn`` mark the corresponding horizontal deltas.
    """
    word_masks: dict[str, int] = defaultdict(int)
    for position, word in enumerate(pattern):
        word_masks[word] |= 1 << position
    column_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vp, vn = column_mask, 0
    min_distance = distance = len(pattern)
    for word in text:
        xv = word_masks.get(word, 0) | vn
        diagonal_zero = (((xv & vp) + vp) ^ vp) | xv
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        distance += (hp >> last_row & 1) - (hn >> last_row & 1)
        vn = hp << 1 & diagonal_zero & column_mask
        vp = (hn << 1 | ~(hp << 1 | diagonal_zero)) & column_mask
        min_distance = min(min_distance, distance)
    return min_distance


class BenchmarkMatcher:
    """Fuzzy-match one block of benchmark items against texts preprocessed with ``normalize_texts``."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_words: int
    ) -> None:
        self._items: list[tuple[int | None, list[str], int]] = []
        inverted_index = defaultdict(list)
        for (item_id, _), text in zip(
            items, normalize_texts([text for _, text in items])
        ):
            if len(words := text.split()) >= min_words:
                max_edits = int(len(words) * error_rate)
                for start, end in pairwise(
                    len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
                ):
                    inverted_index[f" {' '.join(words[start:end])} "].append(
                        (len(self._items), end)
                    )
                self._items.append((item_id, words, max_edits))
        self._pieces = ahocorasick.Automaton()
        for segment, postings in inverted_index.items():
            self._pieces.add_word(segment, postings)
        self._pieces.make_automaton()

    def matches(self, text: str) -> list[tuple[int | None, int]]:
        candidates = self._likely_starts(text)
        words = text.split() if candidates else []
        results = []
        for item_idx, starts in candidates.items():
            item_id, pattern, max_edits = self._items[item_idx]
            spans = _merge_intervals(
                (max(start - max_edits, 0), start + len(pattern) + max_edits)
                for start in sorted(starts)
            )
            passages = (words[start:end] for start, end in spans)
            distances = (
                min_substring_edit_distance(pattern, passage)
                for passage in passages
                if _count_missing_words(pattern, passage) <= max_edits
            )
            distance = min(distances, default=max_edits + 1)
            if distance <= max_edits:
                results.append((item_id, distance))
        return results

    def _likely_starts(self, text: str) -> dict[int, set[int]]:
        """Map each item with a segment in the text to the word offsets where the unedited item would start."""
        starts = defaultdict(set)
        prev_end_pos = 0
        word_offset = 0
        for end_pos, postings in self._pieces.iter(text) if self._items else ():
            word_offset += text.count(" ", prev_end_pos, end_pos)
            prev_end_pos = end_pos
            for item_idx, segment_end in postings:
                starts[item_idx].add(word_offset - segment_end)
        return starts


def _count_missing_words(pattern: Sequence[str], passage: Iterable[str]) -> int:
    """Return a cheap lower bound on the edit distance, which prunes most hits on phrases shared by many items."""
    return len(pattern) - sum(map(set(passage).__contains__, pattern))


def _merge_intervals(sorted_intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted_intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Yield benchmark items in blocks of at most ``block_bytes``. An oversized item gets its own block."""
    size = F.octet_length(sanitize_utf8()) + 8
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitize_utf8().alias("text"),
        size.alias("size"),
    )
    num_partitions = (items_df.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    block, used_bytes = [], 0
    for item_id, text, item_bytes in items_df.repartition(
        num_partitions
    ).toLocalIterator():
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    if block:
        yield block


def _make_search_fn(
    block: Broadcast, error_rate: float, min_words: int
) -> Callable[[list[str]], Iterable[tuple]]:
    matcher = BenchmarkMatcher(block.value, error_rate, min_words)
    return lambda texts: zip(map(matcher.matches, normalize_texts(texts)))
