"""Suffix-array deduplication: remove every passage that already occurs earlier in the corpus.

Suffixes are MSD radix sorted on their first ``min_bytes`` bytes only, so the groups that remain tied are exactly the
duplicate windows. The leading digit is the window's anchor (see ``suffix_sort``), which distributes suffixes evenly
and lets adjacent windows be shuffled together. Spark performs that first pass:

1. Shuffle only the anchors. A suffix with a unique anchor cannot be a duplicate, so its bytes are never shuffled.
2. Sort the remaining suffixes within each batch, so a heavily duplicated passage is emitted once per batch.
3. Shuffle the remainder by anchor and sort again, this time across the whole corpus.

Hashes are used only for partitioning. Window equality is always determined by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.binding import bind_once
from waybill.llm.arrays import mark_group_starts, isin_sorted, iter_batch_slices
from waybill.llm.columns import text_bytes, unique_column_name, with_struct_fields
from waybill.llm.suffix_sort import (
    MAX_DEPTH,
    RUN_DTYPE,
    iter_anchored_runs,
    split_duplicate_runs,
)
from waybill.session import materialize, measure_size

_ANCHOR_OCCURRENCE_SCHEMA = "anchor bigint, key bigint, runs bigint"
_CONTEXT_SCHEMA = "anchor bigint, context binary"
_RANGE_SCHEMA = "rank bigint, key bigint, start int, windows int"
_FRAGMENT_SCHEMA = f"{_RANGE_SCHEMA}, route bigint, fragment binary, is_crowded boolean"
_RANGE_FIELDS = ("rank", "key", "start", "windows")

_WINDOW_BATCH_SIZE = 1 << 16
_MAX_RANK = 2**63 - 1

# Frequent anchors are detected from a sample of the documents. Sampling affects partitioning only, never results.
# At most _MAX_FREQUENT_ANCHORS are broadcast, so any other anchor covers at most about 1 / _MAX_FREQUENT_ANCHORS
# of the windows.
_SAMPLE_FRACTION = 1 / 32
_MIN_SAMPLE_COUNT = 8
_MAX_FREQUENT_ANCHORS = 1 << 21

# A task buffers only first occurrences and streams duplicates, so it can handle this many times more duplicates.
_COPIES_PER_CONTEXT = 100


def find_repeated_passages(
    documents_df: DataFrame, min_bytes: int = 100, skew_threshold: int = 30_000
) -> DataFrame:
    """Add ``repeated_spans``: the maximal byte ranges ``[start, end)`` of ``text`` that duplicate earlier text.

    A byte is in a span if it belongs to a substring of ``min_bytes`` UTF-8 bytes that also occurs in a document with
    a smaller ``doc_id``, or starts earlier in the same document. Matches may overlap but never cross documents. An
    anchor with more than ``skew_threshold`` distinct contexts is treated as a hot key and its windows are partitioned
    individually, which does not change the result.

    Null, empty and short texts have no spans, and long texts are not truncated. Rows with a null id are ordered last.
    Rows with the same id and text count as one document and get the same spans; different texts with the same id are
    ordered by hash. Empty input produces an empty result.
    """
    if not 0 < min_bytes <= MAX_DEPTH:
        raise ValueError(f"min_bytes must be between 1 and {MAX_DEPTH}")
    key_col = unique_column_name(documents_df, "key")
    ranges_col = unique_column_name(documents_df, "ranges")
    rank = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_RANK))
    keyed_df = documents_df.withColumn(key_col, F.xxhash64(rank, text_bytes()))
    text_cols = [
        rank.alias("rank"),
        F.col(key_col).alias("key"),
        text_bytes().alias("bytes"),
    ]

    frequent = _broadcast_frequent_anchors(
        keyed_df.select(text_cols), min_bytes, skew_threshold
    )
    shared_anchors_df = (
        keyed_df.select(text_cols)
        .mapInArrow(
            partial(_emit_anchor_occurrences, depth=min_bytes, frequent=frequent),
            _ANCHOR_OCCURRENCE_SCHEMA,
        )
        .withColumn("runs", F.sum("runs").over(Window.partitionBy("anchor")))
        .filter(F.col("runs") > 1)
        .groupBy(F.col("key").alias(key_col))
        .agg(F.collect_set("anchor").alias("shared"))
    )
    fragments_df = (
        keyed_df.select("doc_id", "text", key_col)
        .join(shared_anchors_df.hint("merge"), key_col, "left")
        .select(*text_cols, "shared")
        .mapInArrow(
            partial(_sort_within_batches, depth=min_bytes, frequent=frequent),
            _FRAGMENT_SCHEMA,
        )
    )
    end = F.col("start") + F.col("windows") + (min_bytes - 1)
    duplicate_ranges_df = (
        _split_hot_anchors(fragments_df, min_bytes)
        .repartition("route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_sort_across_batches, depth=min_bytes), _RANGE_SCHEMA)
        .groupBy(F.col("key").alias(key_col))
        .agg(
            F.collect_set(F.struct("rank", "start", end.alias("end"))).alias(ranges_col)
        )
    )
    doc_ranges = F.filter(
        F.coalesce(ranges_col, F.array()), lambda byte_range: byte_range["rank"] == rank
    )
    joined_df = keyed_df.join(duplicate_ranges_df.hint("merge"), key_col, "left")
    return with_struct_fields(
        joined_df,
        F.struct(bind_once(doc_ranges, _merge_ranges).alias("repeated_spans")),
    ).drop(key_col, ranges_col)


def remove_repeated_passages(
    documents_df: DataFrame, min_bytes: int = 100
) -> DataFrame:
    """Remove the spans found by ``find_repeated_passages`` from ``text``, and add them as ``repeated_spans``.

    Characters only partially covered by a span are kept, so the text remains valid UTF-8. Null texts stay null.
    """

    def remove_spans(data: Column) -> Column:
        spans = F.transform("repeated_spans", partial(_trim_to_char_boundaries, data))
        return remove_byte_spans(
            data, F.filter(spans, lambda span: span["start"] < span["end"])
        )

    deduplicated_text = F.when(
        F.col("text").isNotNull(), bind_once(text_bytes(), remove_spans).cast("string")
    )
    return find_repeated_passages(documents_df, min_bytes).withColumn(
        "text", deduplicated_text
    )


def remove_byte_spans(data: Column, spans: Column) -> Column:
    """Concatenate the bytes of ``data`` outside ``spans``, which must be ascending and non-overlapping."""

    def extract_gaps(all_bytes: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(all_bytes)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(all_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return F.array_join(bind_once(data, extract_gaps), "").cast("binary")


def _make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping ranges. With starts and ends sorted separately, an end before the next start marks a gap."""

    def build_spans(sorted_bounds: Column) -> Column:
        starts = sorted_bounds["start"]
        ends = sorted_bounds["end"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, _make_span)

    return bind_once(
        _make_span(F.sort_array(ranges["start"]), F.sort_array(ranges["end"])),
        build_spans,
    )


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink the span to exclude partially covered UTF-8 characters."""

    def find_boundary(offset: Column, direction: int) -> Column:
        candidates = F.sequence(offset, offset + 3 * direction)
        char_starts = F.filter(
            candidates,
            lambda pos: ~F.substring(data, pos + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            ),
        )
        return F.coalesce(F.get(char_starts, 0), offset)

    return _make_span(find_boundary(span["start"], 1), find_boundary(span["end"], -1))


def _broadcast_frequent_anchors(
    texts_df: DataFrame, depth: int, skew_threshold: int
) -> Broadcast:
    """Broadcast two sorted arrays: the frequent anchors, known to repeat without a full count, and their hot subset."""
    sample_df = texts_df.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        partial(_emit_anchor_contexts, depth=depth), _CONTEXT_SCHEMA
    )
    anchor_counts_df = materialize(
        sample_df.groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            F.count_distinct(F.xxhash64("context")).alias("contexts"),
        )
        .filter(F.col("count") >= _MIN_SAMPLE_COUNT)
    )
    if measure_size(anchor_counts_df).rows > _MAX_FREQUENT_ANCHORS:
        anchor_counts_df = anchor_counts_df.orderBy(F.desc("count"), "anchor").limit(
            _MAX_FREQUENT_ANCHORS
        )
    anchor_table = anchor_counts_df.toArrow().sort_by("anchor")
    anchors, counts, context_counts = (
        column.to_numpy() for column in anchor_table.columns
    )
    is_hot = (
        np.maximum(context_counts, counts / _COPIES_PER_CONTEXT)
        > skew_threshold * _SAMPLE_FRACTION
    )
    return texts_df.sparkSession.sparkContext.broadcast((anchors, anchors[is_hot]))


def _split_hot_anchors(fragments_df: DataFrame, depth: int) -> DataFrame:
    """Explode the runs of hot anchors into single windows, each partitioned by a hash of the whole window."""
    is_hot = F.col("is_crowded")
    window_offsets = F.sequence(
        F.lit(0), F.when(is_hot, F.col("windows") - 1).otherwise(0)
    )
    window = F.substring("fragment", F.col("step") + 1, depth)
    return fragments_df.withColumn("step", F.explode(window_offsets)).select(
        "rank",
        "key",
        (F.col("start") + F.col("step")).alias("start"),
        F.when(is_hot, 1).otherwise(F.col("windows")).alias("windows"),
        F.when(is_hot, F.xxhash64(window)).otherwise(F.col("route")).alias("route"),
        F.when(is_hot, window).otherwise(F.col("fragment")).alias("fragment"),
    )


def _flatten_binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column as a contiguous buffer with trailing padding, and the offsets of its values."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.pad(np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], (0, 8)),
        offsets - offsets[0],
    )


def _ranges(runs: np.ndarray) -> dict[str, np.ndarray]:
    return {field: np.ascontiguousarray(runs[field]) for field in _RANGE_FIELDS}


def _emit_anchor_contexts(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of each text with the bytes of their runs."""
    for batch in batches:
        data, offsets = _flatten_binary_column(batch["bytes"])
        for runs, text_indices in iter_anchored_runs(data, offsets, depth):
            runs = runs[mark_group_starts(runs["route"], text_indices)]
            for chunk in (
                runs[batch_slice]
                for batch_slice in iter_batch_slices(
                    runs["windows"], _WINDOW_BATCH_SIZE
                )
            ):
                yield pa.record_batch(
                    {
                        "anchor": chunk["route"].copy(),
                        "context": _extract_run_bytes(data, chunk, depth),
                    }
                )


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], depth: int, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the anchors of each text, excluding frequent anchors, which would be hot keys."""
    for batch in batches:
        for runs, text_indices in iter_anchored_runs(
            *_flatten_binary_column(batch["bytes"]), depth
        ):
            group_starts = np.flatnonzero(
                mark_group_starts(runs["route"], text_indices)
            )
            anchors = runs["route"][group_starts]
            keys = batch["key"].to_numpy()[text_indices[group_starts]]
            occurrences = pa.record_batch(
                {
                    "anchor": anchors,
                    "key": keys,
                    "runs": np.diff(group_starts, append=len(runs)),
                }
            )
            yield occurrences.filter(~isin_sorted(anchors, frequent.value[0]))


def _sort_within_batches(
    batches: Iterator[pa.RecordBatch], depth: int, frequent: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Sort, within each batch, the suffixes whose anchor occurs more than once in the corpus."""
    frequent_anchors, hot_anchors = frequent.value
    for batch in batches:
        data, offsets = _flatten_binary_column(batch["bytes"])
        shared_anchors = np.sort(batch["shared"].flatten().to_numpy())
        for runs, text_indices in iter_anchored_runs(data, offsets, depth):
            runs["rank"], runs["key"] = (
                batch["rank"].to_numpy()[text_indices],
                batch["key"].to_numpy()[text_indices],
            )
            runs = runs[
                isin_sorted(runs["route"], shared_anchors)
                | isin_sorted(runs["route"], frequent_anchors)
            ]
            runs = runs[np.argsort(runs["route"], kind="stable")]
            for batch_slice in iter_batch_slices(runs["windows"], _WINDOW_BATCH_SIZE):
                yield _build_fragment_batch(
                    data,
                    *split_duplicate_runs(data, runs[batch_slice], depth),
                    depth,
                    hot_anchors,
                )


def _build_fragment_batch(
    data: np.ndarray,
    duplicate_runs: np.ndarray,
    first_runs: np.ndarray,
    depth: int,
    hot_anchors: np.ndarray,
) -> pa.RecordBatch:
    """Build a batch in which only first occurrences include their bytes.

    Duplicates are already resolved, so they need no bytes and can go to any partition.
    """
    return pa.record_batch(
        {
            **_ranges(np.concatenate([first_runs, duplicate_runs])),
            "route": np.concatenate(
                [first_runs["route"], duplicate_runs["key"] ^ duplicate_runs["start"]]
            ),
            "fragment": pa.array(
                _extract_run_bytes(data, first_runs, depth)
                + [None] * len(duplicate_runs),
                pa.binary(),
            ),
            "is_crowded": np.pad(
                isin_sorted(first_runs["route"], hot_anchors), (0, len(duplicate_runs))
            ),
        }
    )


def _extract_run_bytes(data: np.ndarray, runs: np.ndarray, depth: int) -> list[bytes]:
    ends = runs["at"] + runs["windows"] + depth - 1
    return [
        data[start:end].tobytes()
        for start, end in zip(runs["at"].tolist(), ends.tolist())
    ]


def _sort_across_batches(
    batches: Iterator[pa.RecordBatch], depth: int
) -> Iterator[pa.RecordBatch]:
    """Finish the suffix sort on fragments ordered by ``route`` and yield the duplicate ranges.

    Only the first occurrences for the last ``route`` value are carried over to the next batch.
    """
    carryover_runs = np.zeros(0, RUN_DTYPE)
    carryover_bytes = []
    for batch in batches:
        yield batch.filter(batch["fragment"].is_null()).select(_RANGE_FIELDS)
        batch = batch.filter(batch["fragment"].is_valid())
        group_starts = np.flatnonzero(mark_group_starts(batch["route"].to_numpy()))
        for group_slice in iter_batch_slices(
            np.add.reduceat(batch["windows"].to_numpy(), group_starts),
            _WINDOW_BATCH_SIZE,
        ):
            chunk = batch[
                group_starts[group_slice.start] : (
                    group_starts[group_slice.stop]
                    if group_slice.stop < len(group_starts)
                    else None
                )
            ]
            runs = np.zeros(len(chunk), RUN_DTYPE)
            for field in (*_RANGE_FIELDS, "route"):
                runs[field] = chunk[field].to_numpy()
            runs = np.concatenate([carryover_runs, runs])
            data, offsets = _flatten_binary_column(
                pa.concat_arrays(
                    [
                        pa.array(carryover_bytes, chunk["fragment"].type),
                        chunk["fragment"],
                    ]
                )
            )
            runs["at"] = offsets[:-1]
            duplicate_runs, first_runs = split_duplicate_runs(data, runs, depth)
            yield pa.record_batch(_ranges(duplicate_runs))
            carryover_runs = first_runs[
                (first_runs["route"] == runs["route"][-1])
                & (group_slice.stop == len(group_starts))
            ]
            carryover_bytes = _extract_run_bytes(data, carryover_runs, depth)
