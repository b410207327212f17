import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, prose, read_table_rows
from tests.support import session_settings, collect_sorted_tuples
from waybill.llm import queries
from waybill.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from waybill.llm.suffix_sort import find_first_equal_suffixes


def reference_repeated_spans(
    texts: dict[int, str | None], depth: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - depth + 1):
            if data[start : start + depth] in seen:
                repeat_mask[start : start + depth] = b"x" * depth
            seen.add(data[start : start + depth])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", repeat_mask)]
    return spans


def collect_spans(spans_df) -> dict:
    return {
        row.doc_id: [tuple(span) for span in row.repeated_spans]
        for row in spans_df.collect()
    }


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=20, max_size=200), st.integers(1, 20))
def test_suffix_sort_finds_first_occurrence_of_each_window(text, depth):
    windows = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    starts = np.arange(len(windows))
    first_occurrences = find_first_equal_suffixes(
        np.frombuffer(text.encode() + bytes(7), np.uint8), starts, starts == 0, depth
    )
    assert first_occurrences.tolist() == [windows.index(window) for window in windows]


@pytest.mark.parametrize(
    ("depth", "crowd"), [(100, 30_000), (100, 1), (13, 1), (1, 30_000)]
)
def test_spans_match_brute_force_with_small_arrow_batches(spark, depth, crowd):
    rng = random.Random(depth)
    common_text = prose("common", 9)
    passages = [prose(f"passage {n}", 5 + 6 * n) + "é" for n in range(8)]
    texts = {
        rng.randrange(-(10**6), 10**6): " ".join(
            [prose(n, 8), common_text, prose(-n, 6), *rng.choices(passages, k=n % 3)]
        )
        for n in range(600)
    }
    texts |= {
        1: "a" * 500,
        2: "ab " * 30_000,
        3: "x" * 99,
        4: "x" * 99,
        5: "",
        6: None,
        7: prose("long", 12_000) * 2,
    }
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        actual_spans = collect_spans(
            find_repeated_passages(
                make_documents_df(spark, texts.items()), depth, crowd
            )
        )
    assert actual_spans == reference_repeated_spans(texts, depth)


def test_repeated_bytes_match_brute_force(spark, small_folder):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(small_folder, "documents")
    }
    expected = []
    for doc_id, spans in reference_repeated_spans(texts, 100).items():
        data = texts[doc_id].encode()
        remaining_bytes = bytearray(data)
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, small_folder).collect()))
        == expected
    )


def test_handles_duplicate_rows_null_ids_and_column_name_conflicts(spark):
    text = prose(1)
    docs_df = make_documents_df(
        spark, [(5, text), (5, text), (None, text), (None, None), (5, prose(2))]
    )
    docs_df = docs_df.withColumns(
        {
            name: F.lit("mine")
            for name in ("key", "_key", "_ranges", "shared", "repeated_spans")
        }
    )
    result = remove_repeated_passages(docs_df).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in result) == sorted(
        [(0, ""), (0, ""), (5, text), (5, text), (5, prose(2))]
    )
    assert sum(row.text is None for row in result) == 1
    assert {(row.key, row["_key"], row["_ranges"], row.shared) for row in result} == {
        ("mine",) * 4
    }


def test_preserves_partially_matched_multibyte_characters(spark):
    # The characters on either side of the passage differ in only one of their two UTF-8 bytes.
    passage = prose(3)
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, f"é{passage}é"), (2, f"©{passage}è")])
    )
    assert dict(collect_sorted_tuples(result_df, "doc_id", "text"))[2] == "©è"


def test_long_single_character_run_keeps_only_first_character(spark):
    assert collect_sorted_tuples(
        remove_repeated_passages(make_documents_df(spark, [(1, "a" * 1_200_000)])),
        "text",
    ) == [("a",)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
