import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import make_documents_df, prose, read_table_rows
from tests.support import session_settings
from waybill.llm import queries
from waybill.llm.bk_trees import BKForest, build_trees
from waybill.llm.near_duplicates import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
    simhash,
)
from waybill.sources.folders import literal_rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return {node: min(component) for node, component in components.items()}


def make_clustered_fingerprints() -> list[int]:
    """Return dense fingerprint clusters, plus a chain whose endpoints are far apart in Hamming distance."""
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(3)]
    clustered = {
        rng.choice(centres) ^ sum(1 << bit for bit in rng.sample(range(44, 64), 4))
        for _ in range(500)
    }
    return (
        np.array(sorted(clustered | {4**step - 1 for step in range(33)}), np.uint64)
        .view(np.int64)
        .tolist()
    )


@pytest.mark.parametrize(
    "text", ["", " \t\r\n", "One", "ÉA  b", "a b\x1cc d\x0be\x0cF g", "x y z " * 15_000]
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("radius", [0, 2, 5])
def test_bk_tree_search_returns_exactly_the_values_within_radius(radius):
    values = make_clustered_fingerprints()
    nodes = np.array(values)
    roots = np.zeros(len(values), np.int64)
    matches = BKForest(nodes, build_trees(nodes, roots)).search(nodes, roots, radius)
    indices = range(len(values))
    assert sorted(zip(*matches)) == [
        (a, b)
        for a in indices
        for b in indices
        if reference_hamming_distance(values[a], values[b]) <= radius
    ]


@pytest.mark.parametrize(("shard_size", "broadcast_limit"), [(4096, "10m"), (12, "-1")])
def test_sharding_preserves_connected_components(spark, shard_size, broadcast_limit):
    values = make_clustered_fingerprints()
    fingerprints_df = literal_rows(
        spark, [{"fingerprint": value} for value in values], "fingerprint bigint"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "40",
    }
    with session_settings(spark, settings):
        edges = find_fingerprint_edges(fingerprints_df, 2, shard_size).collect()
    expected_edges = [
        (left, right)
        for left in values
        for right in values
        if reference_hamming_distance(left, right) <= 2
    ]
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected_edges)


def test_simhash_groups_match_brute_force(spark, medium_folder):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(medium_folder, "documents")
    }
    edges = [
        (left, right)
        for left in fingerprints
        for right in fingerprints
        if reference_hamming_distance(fingerprints[left], fingerprints[right]) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(
            reference_connected_components(fingerprints, edges).items()
        )
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, medium_folder).collect()))
        == expected
    )


EDGE_CASE_ROWS = [(3, prose(1)), (3, prose(1)), (None, prose(1)), (9, prose(1).upper())]
EDGE_CASE_ROWS += [(7, None), (8, " "), (None, prose(2))]


def test_groups_edge_case_rows(spark):
    groups = find_near_duplicate_groups(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
            "fingerprint", F.lit("mine")
        )
    ).collect()
    expected = [(3, 3), (3, 3), (None, 3), (9, 3), (7, 7), (8, 7), (None, None)]
    assert sorted(
        ((row.doc_id, row.component_id) for row in groups), key=str
    ) == sorted(expected, key=str)


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    conflicting_columns = {
        name: F.lit("mine") for name in ("fingerprint", "group", "_identity")
    }
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS).withColumns(conflicting_columns)
    ).collect()
    expected = [
        (*row, "mine", "mine", "mine")
        for row in [(3, prose(1)), (7, None), (None, prose(2))]
    ]
    assert sorted(map(tuple, deduplicated_rows), key=str) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []
