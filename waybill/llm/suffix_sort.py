"""Executor-side routines for passage deduplication: compute suffix anchors and sort suffixes to a fixed depth.

A *window* is the first ``depth`` bytes of a suffix. Its *anchor* (minimizer) is the minimum hash of its short
substrings, so equal windows have equal anchors. Adjacent windows usually share an anchor and are processed together
as a *run*.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from waybill.llm.arrays import mark_group_starts, expand_group_indices, mark_duplicates

# A run of windows: its leading radix digit, used as the partition key (route), its document (rank, then key), its
# byte offset in the document (start) and in the task's buffer (at), and its window count (windows).
RUN_DTYPE = np.dtype(
    [
        ("route", "i8"),
        ("rank", "i8"),
        ("key", "i8"),
        ("start", "i4"),
        ("at", "i8"),
        ("windows", "i4"),
    ]
)

# Bytes are hashed in blocks that fit in the CPU cache. A position within a block fits in _POSITION_BITS bits.
_BLOCK_BYTES = 1 << 15
_POSITION_BITS = 24
_ANCHOR_HASH_BITS = 48
_RUNS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

MAX_DEPTH = (1 << _POSITION_BITS) - _BLOCK_BYTES


def iter_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all windows of the texts ``data[offsets[i]:offsets[i + 1]]`` as runs keyed by anchor, with each run's ``i``.

    Runs are yielded in batches because a text consisting of one repeated character produces a run for every byte.
    """
    boundaries = np.sort(np.concatenate([offsets, offsets - depth + 1]))
    block_starts = range(offsets[0], offsets[-1] - depth + 1, _BLOCK_BYTES)
    buffered_runs = []
    buffered_count = 0
    for block_start in block_starts:
        block = data[
            block_start : min(block_start + _BLOCK_BYTES + depth - 1, offsets[-1])
        ]
        hashes, positions = _find_anchor_positions(block, depth)
        is_run_start = mark_group_starts(positions)
        is_run_start[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [block_start, block_start + len(positions)]
                    )
                )
            ]
            - block_start
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        runs = np.zeros(len(run_starts), RUN_DTYPE)
        runs["route"] = hashes[positions[run_starts]] & ((1 << _ANCHOR_HASH_BITS) - 1)
        runs["at"], runs["windows"] = run_starts + block_start, np.diff(
            run_starts, append=len(positions)
        )
        buffered_runs.append(
            runs[
                runs["at"] + depth
                <= offsets[np.searchsorted(offsets, runs["at"], "right")]
            ]
        )
        buffered_count += len(buffered_runs[-1])
        if buffered_count >= _RUNS_PER_BATCH or block_start == block_starts[-1]:
            runs = np.concatenate(buffered_runs)
            buffered_runs = []
            buffered_count = 0
            text_indices = np.searchsorted(offsets, runs["at"], "right") - 1
            runs["start"] = runs["at"] - offsets[text_indices]
            yield runs, text_indices


def _find_anchor_positions(
    block: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each k-gram (k up to ``depth / 3``) and the position of each window's leftmost minimum hash."""
    hashes, kgram_length = block.astype(np.uint64), 1
    while 2 * kgram_length <= depth // 3:
        hashes = (
            hashes[:-kgram_length]
            * np.uint64(pow(_HASH_MULTIPLIER, kgram_length, 1 << 64))
            + hashes[kgram_length:]
        )
        kgram_length *= 2
    hashes = (hashes ^ (hashes >> 29)) * np.uint64(_HASH_MULTIPLIER)

    sliding_min = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(
        len(hashes), dtype=np.uint64
    )
    width, target_width = 1, depth - kgram_length + 1
    while width < target_width:
        step = min(width, target_width - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width += step
    return hashes, sliding_min & ((1 << _POSITION_BITS) - 1)


def find_first_equal_suffixes(
    data: np.ndarray, starts: np.ndarray, is_group_start: np.ndarray, depth: int
) -> np.ndarray:
    """For each suffix in ``starts``, return the index of the first one with the same ``depth``-byte prefix.

    This is an MSD radix sort whose initial groups are marked by ``is_group_start``. Each pass sorts and splits every
    group by the next few bytes, then drops singleton groups. The groups that remain at ``depth`` are exactly the
    duplicate windows, and because the sort is stable, each begins with its first occurrence.
    ``data`` must extend at least seven bytes past the last window.
    """
    uint64_view = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    digit_bytes = (63 - len(starts).bit_length()) // 8
    active_indices = np.arange(len(starts))
    first_indices = active_indices.copy()
    for byte_offset in range(0, depth, digit_bytes):
        digit_bits = 8 * min(digit_bytes, depth - byte_offset)
        digits = uint64_view[byte_offset:][starts[active_indices]] >> (64 - digit_bits)
        sort_keys = (np.cumsum(is_group_start, dtype=np.uint64) << digit_bits) | digits
        order = np.argsort(sort_keys, kind="stable")
        is_group_start = mark_group_starts(sort_keys[order])
        is_tied = mark_duplicates(is_group_start)
        active_indices = active_indices[order[is_tied]]
        is_group_start = is_group_start[is_tied]
    first_indices[active_indices] = active_indices[is_group_start][
        np.cumsum(is_group_start) - 1
    ]
    return first_indices


def split_duplicate_runs(
    data: np.ndarray, runs: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split runs into duplicates, whose windows also occur earlier within ``runs``, and first occurrences.

    A first occurrence that is listed twice, for example because of a duplicate row, is returned once.
    """
    runs = runs[
        np.lexsort([runs[field] for field in ("start", "key", "rank", "route")])
    ]
    has_shared_route = mark_duplicates(mark_group_starts(runs["route"]))
    singleton_runs, runs = runs[~has_shared_route], runs[has_shared_route]

    run_indices, window_offsets = expand_group_indices(runs["windows"])
    first_indices = find_first_equal_suffixes(
        data,
        runs["at"][run_indices] + window_offsets,
        mark_group_starts(runs["route"][run_indices]),
        depth,
    )
    is_first = first_indices == np.arange(len(first_indices))
    position_keys = [
        runs["rank"][run_indices],
        runs["key"][run_indices],
        runs["start"][run_indices] + window_offsets,
    ]
    is_duplicate = np.logical_or.reduce(
        [values != values[first_indices] for values in position_keys]
    )

    split_points = np.flatnonzero(
        mark_group_starts(run_indices, is_first, is_duplicate)
    )
    segments = runs[run_indices[split_points]]
    segments["start"] += window_offsets[split_points]
    segments["at"] += window_offsets[split_points]
    segments["windows"] = np.diff(split_points, append=len(run_indices))
    return _merge_adjacent_runs(segments[is_duplicate[split_points]]), np.concatenate(
        [singleton_runs, segments[is_first[split_points]]]
    )


def _merge_adjacent_runs(runs: np.ndarray) -> np.ndarray:
    """Merge contiguous runs within each document, covering the same windows."""
    runs = runs[np.lexsort([runs["start"], runs["key"]])]
    is_group_start = mark_group_starts(runs["rank"], runs["key"])
    is_group_start[1:] |= runs["start"][1:] != (runs["start"] + runs["windows"])[:-1]
    merged_runs = runs[is_group_start]
    merged_runs["windows"] = np.add.reduceat(
        runs["windows"], np.flatnonzero(is_group_start)
    )
    return merged_runs
