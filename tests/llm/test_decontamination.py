from pathlib import Path
from urllib.parse import urlsplit

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, prose, read_table_rows
from tests.support import collect_sorted_tuples
from waybill.llm import queries
from waybill.llm.decontamination import (
    BenchmarkMatcher,
    drop_contaminated,
    find_benchmark_items,
    min_substring_edit_distance,
    normalize_texts,
)
from waybill.session import get_shared_dir

WORD_LISTS = st.lists(st.sampled_from(["a", "b", "ab", "c"]), min_size=1, max_size=90)


def reference_edit_distance(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def make_benchmark_df(spark, rows):
    return make_documents_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(deadline=None, database=None, max_examples=300)
@given(WORD_LISTS, WORD_LISTS)
def test_bit_parallel_edit_distance_matches_dynamic_programming(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(WORD_LISTS, max_size=4), WORD_LISTS, st.sampled_from([0, 0.25, 0.6]))
def test_candidate_filter_has_no_false_negatives(items, text, error_rate):
    matcher = BenchmarkMatcher(
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
        error_rate,
        min_words=1,
    )
    distances = enumerate(reference_edit_distance(item, text) for item in items)
    expected = [
        (item_id, distance)
        for item_id, distance in distances
        if distance <= len(items[item_id]) * error_rate
    ]
    assert sorted(matcher.matches(normalize_texts([" ".join(text)])[0])) == expected


def test_finds_fuzzy_matches_in_full_text_regardless_of_block_size(spark):
    item = prose("item", 20)
    other_item = prose("other", 12)
    cjk_item = "日本で一番高い山は何ですか"
    words = item.split()
    texts = {
        1: f"{prose(1, 50_000)} {item.upper()}",
        2: ",\n".join("edited" if i % 4 == 1 else word for i, word in enumerate(words)),
        3: " ".join("edited" if i % 3 == 2 else word for i, word in enumerate(words)),
        4: f"{other_item} {' '.join(words[:7] + ['an', 'aside'] + words[8:])}",
        5: f"問題：{cjk_item}。",
        6: "Yes, it is.",
        7: None,
        8: "",
    }
    benchmark_df = make_benchmark_df(
        spark,
        [
            (1, item),
            (1, item),
            (None, other_item),
            (3, cjk_item),
            (4, "Yes"),
            (5, None),
            (6, ""),
        ],
    )
    for block_bytes in (1 << 20, 200):
        matches_df = find_benchmark_items(
            make_documents_df(spark, texts.items()),
            benchmark_df,
            block_bytes=block_bytes,
        )
        matches = {
            row.doc_id: list(map(tuple, row.matches)) for row in matches_df.collect()
        }
        assert matches == {
            1: [(1, 0)],
            2: [(1, 5)],
            3: [],
            4: [(None, 0), (1, 2)],
            5: [(3, 0)],
            6: [],
            7: [],
            8: [],
        }


def test_multi_block_benchmark_does_not_materialize_corpus(spark, no_broadcasts):
    items = [(item_id, prose(f"item {item_id}", 20)) for item_id in range(4)]
    texts = [prose(seed, 20_000) for seed in range(20)] + [
        " ".join(text for _, text in items)
    ] * 500
    docs_df = make_documents_df(spark, enumerate(texts))
    shared_dir = Path(urlsplit(get_shared_dir(spark)).path)
    existing_files = set(shared_dir.rglob("part-*"))
    matches_df = find_benchmark_items(
        docs_df, make_benchmark_df(spark, items), block_bytes=1
    )
    assert collect_sorted_tuples(matches_df.groupBy(F.size("matches")).count()) == [
        (0, 20),
        (4, 500),
    ]
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(shared_dir.rglob("part-*")) - existing_files
        )
        < sum(map(len, texts)) / 4
    )


def test_report_flags_exactly_the_documents_containing_a_benchmark_item(
    spark, medium_folder
):
    items = [row["text"] for row in read_table_rows(medium_folder, "benchmark")]
    expected_ids = {
        row["doc_id"]
        for row in read_table_rows(medium_folder, "documents")
        if any(item in row["text"] for item in items)
    }
    flagged_df = queries.benchmark_leaks(spark, medium_folder).filter(
        "contaminated AND least_distance = 0"
    )
    assert expected_ids and {row.doc_id for row in flagged_df.collect()} == expected_ids


def test_handles_edge_case_rows_column_collisions_and_empty_input(spark):
    docs_df = make_documents_df(
        spark, [(None, "clean"), (None, "clean"), (1, None), (1, prose(1))]
    )
    docs_df = docs_df.withColumns(
        {name: F.lit("mine") for name in ("matches", "row", "_found")}
    )
    benchmark_df = make_benchmark_df(spark, [(1, prose(1))])
    assert (
        collect_sorted_tuples(drop_contaminated(docs_df, benchmark_df))
        == collect_sorted_tuples(docs_df)[:3]
    )
    assert collect_sorted_tuples(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == collect_sorted_tuples(docs_df)
    assert (
        find_benchmark_items(docs_df, benchmark_df)
        .filter("size(matches) = 1 AND _found = 'mine'")
        .count()
        == 1
    )
    assert drop_contaminated(docs_df.limit(0), benchmark_df).collect() == []
