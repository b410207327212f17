"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then partitioned into *shards*: the bits are split into ``radius + 1`` blocks, so any
two fingerprints within the radius match exactly on at least one block. Oversized shards are split recursively on
their remaining bits, which bounds shard size without losing matches. Executors build one BK-tree per shard. The trees
are broadcast to the probes if their measured size allows, with a shuffle join as the fallback.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import mark_group_starts, mark_duplicates
from waybill.llm.bk_trees import BKForest, build_trees, union_components
from waybill.llm.columns import text_bytes, unique_column_name, with_python_columns
from waybill.operators.graph import connected_components
from waybill.operators.joins import broadcast_if_small, join_lookup
from waybill.session import materialize, inherit_size_bound

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBES_PER_ROW, _PROBES_AT_ONCE = 2048, 256
_FOREST_SCHEMA = (
    "forest bigint, nodes array<bigint>, edges array<bigint>, roots array<bigint>"
)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text with fewer than ``shingle_words`` words forms a
    single shingle, and text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Documents are connected if the Hamming distance between their fingerprints is at most ``radius``. ``shard_size``
    limits the size of each tree and does not affect the result. Other input columns are ignored.

    Text that is null or has no words gets fingerprint zero and is matched like any other. Long text is not truncated.
    Duplicate rows and ids each produce their own output row. Rows with a null id are matched too, and a group with
    only null ids has a null ``component_id``. Empty input returns an empty result.
    """
    grouped_df = _with_components(
        documents.select("doc_id", "text"), shingle_words, radius, shard_size
    )
    return grouped_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = 4096,
) -> DataFrame:
    """Deduplicate each group from ``find_near_duplicate_groups``, keeping the row with the smallest id unchanged.

    A row with a null id is kept only if all ids in its group are null. Ties are broken by text hash, and arbitrarily
    among rows with the same id and text.
    """
    key_col = unique_column_name(documents, "identity")
    doc_id = F.col("doc_id")
    key_fields = [
        doc_id.isNull().alias("no_id"),
        F.zeroifnull(doc_id).alias("id"),
        F.xxhash64("text").alias("text_hash"),
    ]
    keyed_df = documents.withColumn(key_col, F.struct(*key_fields))
    grouped_df = _with_components(
        keyed_df.select("doc_id", "text", key_col), shingle_words, radius, shard_size
    )
    min_keys_df = grouped_df.groupBy("group").agg(F.min(key_col).alias(key_col))
    return (
        keyed_df.dropDuplicates([key_col])
        .join(min_keys_df.hint("merge"), key_col, "left_semi")
        .drop(key_col)
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return (``left``, ``right``) edges that connect distinct fingerprints within ``radius``, directly or transitively.

    Matches are merged within each task, so a dense cluster yields a few edges per member instead of all pairs. The
    connected components are the same.
    """
    if not 0 <= radius < 64 or shard_size < 2**radius:
        raise ValueError(
            "radius must be from 0 to 63, and shard_size at least 2 to that power"
        )
    sharded_df = _assign_bounded_shards(fingerprints, radius, shard_size)
    forests_df = materialize(
        sharded_df.repartition("shard")
        .sortWithinPartitions("shard", "fingerprint")
        .mapInArrow(_build_forests, _FOREST_SCHEMA)
    )
    probe_offset = F.explode(
        F.sequence(F.lit(0), F.size("nodes") - 1, F.lit(_PROBES_PER_ROW))
    )
    probes_df = (
        forests_df.select("forest", "roots", probe_offset.alias("first"))
        .withColumn("roots", F.slice("roots", F.col("first") + 1, _PROBES_PER_ROW))
        .repartition("forest", "first")
    )
    searches_df = probes_df.join(broadcast_if_small(forests_df.drop("roots")), "forest")
    return searches_df.mapInArrow(
        partial(_search_forests, radius=radius), "left bigint, right bigint"
    )


def _with_components(
    documents: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, ``group`` (the component's smallest fingerprint) and ``component_id``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")

    def compute_fingerprints(texts: list[bytes]) -> Iterator[tuple[int]]:
        return ((simhash(text, shingle_words),) for text in texts)

    fingerprinted_df = with_python_columns(
        documents, [text_bytes()], "fingerprint bigint", lambda: compute_fingerprints
    )
    rows_df = materialize(fingerprinted_df.drop("text"))
    distinct_df = rows_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows")
    )
    components_df = connected_components(
        find_fingerprint_edges(distinct_df, radius, shard_size), "left", "right"
    )
    duplicates_df = materialize(
        distinct_df.join(
            components_df.hint("merge"), F.col("fingerprint") == F.col("node"), "left"
        )
        .filter((F.col("rows") > 1) | F.col("component").isNotNull())
        .select(
            "fingerprint",
            "first",
            F.coalesce("component", "fingerprint").alias("group"),
        )
    )
    min_ids_df = inherit_size_bound(
        duplicates_df,
        duplicates_df.groupBy("group").agg(F.min("first").alias("component_id")),
    )
    groups_df = inherit_size_bound(
        duplicates_df, join_lookup(duplicates_df.drop("first"), min_ids_df, ["group"])
    )
    return join_lookup(rows_df, groups_df, ["fingerprint"]).withColumns(
        {
            "group": F.coalesce("group", "fingerprint"),
            "component_id": F.coalesce("component_id", "doc_id"),
        }
    )


def _refine_masks(mask: int, radius: int) -> Column:
    """Return ``radius + 1`` masks, each extending ``mask`` with a disjoint block of its unset bits."""
    free_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
    unsigned_masks = [
        (mask | sum(free_bits[block :: radius + 1])) % 2**64
        for block in range(radius + 1)
    ]
    return F.array(
        *(
            F.lit(value).cast("bigint")
            for value in np.array(unsigned_masks, np.uint64).view(np.int64).tolist()
        )
    )


def _assign_bounded_shards(
    fingerprints: DataFrame, radius: int, shard_size: int
) -> DataFrame:
    """Return (``shard``, ``fingerprint``) rows such that any two fingerprints within ``radius`` share a shard.

    A shard holds the fingerprints that are equal under a bit mask. Each level leaves fewer bits unmasked, so the loop
    terminates.
    """
    level_dfs, masks = [], [0]
    pending_df = fingerprints.select(
        "fingerprint", F.lit(0).cast("bigint").alias("mask")
    )
    while True:
        refined_masks = F.coalesce(
            *(
                F.when(F.col("mask") == mask, _refine_masks(mask, radius))
                for mask in masks
            )
        )
        sharded_df = pending_df.select(
            "fingerprint", F.explode(refined_masks).alias("mask")
        )
        sharded_df = sharded_df.withColumn(
            "shard", F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
        )
        oversized_df = (
            sharded_df.groupBy("shard", "mask")
            .count()
            .filter(F.col("count") > shard_size)
        )
        masks = [row.mask for row in oversized_df.select("mask").distinct().collect()]
        if not masks:
            return reduce(DataFrame.unionByName, level_dfs, sharded_df).select(
                "shard", "fingerprint"
            )
        sharded_df = materialize(
            join_lookup(sharded_df, materialize(oversized_df), ["shard", "mask"])
        )
        level_dfs.append(sharded_df.filter(F.col("count").isNull()).drop("count"))
        pending_df = sharded_df.filter(F.col("count").isNotNull())


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by shard into 2 x N arrays of shards and fingerprints, without splitting any shard."""
    buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, [batch["shard"].to_numpy(), batch["fingerprint"].to_numpy()]],
            axis=1,
        )
        last_shard_start = np.searchsorted(buffer[0], buffer[0, -1])
        yield buffer[:, :last_shard_start]
        buffer = buffer[:, last_shard_start:]
    yield buffer


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build a BK-tree for each shard with at least two fingerprints, yielding each batch's trees as one row."""
    for batch in _rebatch_by_shard(batches):
        shards, nodes = batch[:, mark_duplicates(mark_group_starts(batch[0]))]
        if len(nodes):
            roots = np.searchsorted(shards, shards)
            yield pa.record_batch(
                {
                    "forest": shards[:1],
                    "nodes": [nodes.copy()],
                    "edges": [build_trees(nodes, roots)],
                    "roots": [roots],
                }
            )


def _search_forests(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Probe each row's forest with a slice of its own nodes, linking matches to their component's representative."""
    for batch in batches:
        for row_idx, offset in enumerate(batch["first"].to_pylist()):
            nodes, edges, roots = (
                batch[name][row_idx].values.to_numpy()
                for name in ("nodes", "edges", "roots")
            )
            forest = BKForest(nodes, edges)
            representatives = np.arange(len(nodes))
            for start in range(0, len(roots), _PROBES_AT_ONCE):
                indices = np.arange(start, min(start + _PROBES_AT_ONCE, len(roots)))
                probe_idx, match_idx = forest.search(
                    nodes[offset + indices], roots[indices], radius
                )
                representatives = union_components(
                    representatives, offset + indices[probe_idx], match_idx
                )
            has_edge = nodes != nodes[representatives]
            yield pa.record_batch(
                {"left": nodes[has_edge], "right": nodes[representatives[has_edge]]}
            )
