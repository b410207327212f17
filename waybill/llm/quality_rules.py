"""Rule-based quality filtering: remove failing lines, then reject documents that lose too much text.

All rules are built-in row-level expressions, so they need no shuffle or Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.binding import bind_once
from waybill.llm.columns import text_or_empty, with_struct_fields

# The predefined character classes are ASCII-only, and match several times faster than equivalent explicit ranges.
_WORD_PATTERN = r"\S+"
_SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*(?:\s|\z)|[。！？]|:\s*\z"""
_NON_PUNCTUATION_PATTERN = r"\P{Punct}+"

_MENU_SEPARATORS = ("|", "›", "·", "•", " > ", " » ", " / ")
_POSITION_BITS = 31

# Shorter lines are treated as this long when computing the punctuation limit.
_SHORT_LINE_THRESHOLD = 20

# Phrases commonly found in site notices and buttons.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Percentages are integers so that comparisons are exact."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 50
    max_punctuation_percent: int = 20
    menu_item_chars: int = 25
    notice_chars: int = 200
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES


def first_failed_line_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule that the line fails, or null if it passes all of them.

    - ``navigation``: has two or more menu separators, at most ``menu_item_chars`` apart on average.
    - ``boilerplate``: is at most ``notice_chars`` long and contains a boilerplate phrase (case-insensitive).
    - ``punctuation``: has no sentence terminator, or is over ``max_punctuation_percent`` ASCII punctuation.
    """
    line_length = F.length(line)
    has_separator = F.greatest(
        *(line.contains(separator) for separator in _MENU_SEPARATORS)
    )
    separator_count = F.regexp_count(
        line, F.lit("|".join(map(re.escape, _MENU_SEPARATORS)))
    ).cast("bigint")
    is_menu = has_separator & bind_once(
        separator_count,
        lambda n: (n >= 2) & (line_length <= (n + 1) * rules.menu_item_chars),
    )
    boilerplate_pattern = (
        "|".join(re.escape(phrase.lower()) for phrase in rules.boilerplate) or "(?!)"
    )
    punct_count = F.octet_length(F.regexp_replace(line, _NON_PUNCTUATION_PATTERN, ""))
    exceeds_punct_limit = _exceeds_percent(
        punct_count,
        rules.max_punctuation_percent,
        F.greatest(line_length, F.lit(_SHORT_LINE_THRESHOLD)),
    )
    return (
        F.when(is_menu, "navigation")
        .when(
            (line_length <= rules.notice_chars)
            & F.lower(line).rlike(boilerplate_pattern),
            "boilerplate",
        )
        .when(~line.rlike(_SENTENCE_END_PATTERN) | exceeds_punct_limit, "punctuation")
    )


def apply_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text`` (``text`` without its failing lines), the ``kept`` flag, and the underlying metrics.

    These metrics describe the original text: ``n_words``; ``word_chars`` (code points in words); ``n_symbols``
    (occurrences of ``#*$%&|<>``); ``n_dup_lines`` (non-blank lines that duplicate an earlier line); and
    ``n_repeat_words`` (words in a repeated trigram). ``base_failed`` is true if there are too few words or too many
    repeated words. ``n_removed_lines`` and ``removed_chars`` measure what cleaning removed. A document is kept unless
    it fails the base rules or loses more than ``max_lost_percent`` of its characters. Values exactly at a threshold
    pass.

    Null text is treated as empty, has counts of 0 and is rejected. Blank lines are preserved. Each row is evaluated
    independently on its full text, and empty input returns an empty result.
    """

    def compute_metrics(text: Column) -> Column:
        lines = F.split(text, "\n")
        parsed = F.struct(
            F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
            F.filter(lines, lambda line: line.rlike(_WORD_PATTERN)).alias(
                "worded_lines"
            ),
            F.filter(
                lines,
                lambda line: ~line.rlike(_WORD_PATTERN)
                | first_failed_line_rule(line, rules).isNull(),
            ).alias("passed"),
        )
        return bind_once(
            parsed,
            lambda x: _compute_text_metrics(
                text, x["words"], x["worded_lines"], x["passed"]
            ),
        )

    metrics_df = with_struct_fields(
        documents, bind_once(text_or_empty(), compute_metrics)
    )
    exceeds_repetition_limit = _exceeds_percent(
        F.col("n_repeat_words"), rules.max_repeated_percent, F.col("n_words")
    )
    exceeds_removal_limit = _exceeds_percent(
        F.col("removed_chars"), rules.max_lost_percent, F.length(text_or_empty())
    )
    return (
        metrics_df.withColumn(
            "removed_chars",
            (F.length(text_or_empty()) - F.length("clean_text")).cast("bigint"),
        )
        .withColumn(
            "base_failed",
            (F.col("n_words") < rules.min_words) | exceeds_repetition_limit,
        )
        .withColumn("kept", ~F.col("base_failed") & ~exceeds_removal_limit)
    )


def _exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    return 100 * count.cast("bigint") > percent * total.cast("bigint")


def _compute_text_metrics(
    text: Column, words: Column, non_blank_lines: Column, passed_lines: Column
) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.octet_length(F.regexp_replace(text, "[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(non_blank_lines)
        - F.size(F.array_distinct(non_blank_lines)),
        "n_repeat_words": F.when(
            F.size(words) > 3, _count_repeated_trigram_words(words)
        ).otherwise(0),
        "n_removed_lines": F.size(F.split(text, "\n")) - F.size(passed_lines),
    }
    fields = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return F.struct(*fields, F.concat_ws("\n", passed_lines).alias("clean_text"))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words that belong to a trigram occurring more than once.

    Each trigram's hash and position are packed into one integer, and sorting these cheaply rules out most trigrams.
    The remaining candidates are sorted and compared as strings.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [F.get(words, pos), F.get(words, pos + 1), F.get(words, pos + 2)]

    def pack_trigram_hash(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), _POSITION_BITS).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("run"), pos.alias("at")
        )

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), pack_trigram_hash)
    candidates = _filter_duplicates_by_key(
        hashes, lambda packed: F.shiftright(packed, _POSITION_BITS)
    )
    starts = _filter_duplicates_by_key(
        F.transform(candidates, unpack_trigram), lambda trigram: trigram["run"]
    )["at"]
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(starts, lambda pos: F.array(pos, pos + 1, pos + 2)))
        )
    )


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Sort the values and keep those that share a key with an adjacent value."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: key(value).isin(
                [key(F.get(sorted_values, i + offset)) for offset in (-1, 1)]
            ),
        )

    return bind_once(F.sort_array(values), keep_adjacent_duplicates)
