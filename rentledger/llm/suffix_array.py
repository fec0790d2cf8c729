"""Find maximal repeats in short strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rentledger.llm.arrays import (
    segment_offsets,
    flatten_bytes,
    segment_ids,
    concat_ranges,
)


class Occurrences(NamedTuple):
    """Parallel arrays with one entry per occurrence. Entries for the same repeat are contiguous."""

    repeat: np.ndarray
    string: np.ndarray
    offset: np.ndarray
    length: np.ndarray


def find_maximal_repeats(
    strings: pa.Array, is_duplicated: np.ndarray, min_length: int
) -> Occurrences:
    """Return all occurrences of every maximal repeat of at least ``min_length`` bytes.

    A repeat is maximal if its occurrences are neither all followed nor all preceded by the same byte.
    String boundaries never match anything. A string flagged in ``is_duplicated`` represents two or more copies, so
    the whole string is a repeat even if no other string contains it.
    """
    data, lengths = flatten_bytes(strings)
    width = int(lengths.max())
    padded = np.zeros((len(lengths), 2 * width), np.uint8)
    padded[np.arange(2 * width) < lengths[:, None]] = data

    # Skip suffixes shorter than min_length. Add a second copy of each duplicated string's longest suffix.
    suffix_counts = np.maximum(lengths - min_length + 1, 0)
    duplicate_idx = np.flatnonzero(is_duplicated & (suffix_counts > 0))
    string_idx = np.concatenate([segment_ids(suffix_counts), duplicate_idx])
    offset = np.concatenate(
        [concat_ranges(0, suffix_counts), np.zeros_like(duplicate_idx)]
    )
    order, lcp = _sort_suffixes_with_lcp(
        sliding_window_view(padded, width, axis=1)[string_idx, offset],
        lengths[string_idx] - offset,
    )
    string_idx = string_idx[order]
    offset = offset[order]
    is_copy = order >= suffix_counts.sum()

    # An interval is left-diverse if any adjacent pair in it is, which a prefix sum checks in constant time.
    left_bytes = np.where(
        offset > 0, padded[string_idx, offset - 1].astype(np.int16), -1
    )
    change_counts = segment_offsets(
        (left_bytes[1:] != left_bytes[:-1]) | (left_bytes[1:] < 0)
    ).tolist()
    intervals = [
        node
        for node in _iter_lcp_intervals(lcp, min_length)
        if change_counts[node[0]] < change_counts[node[1]]
    ]
    first, last, length = np.array(intervals, np.int64).reshape(-1, 3).T
    suffix_idx = concat_ranges(first, last - first + 1)
    repeat_idx = segment_ids(last - first + 1)
    suffix_idx, repeat_idx = (
        suffix_idx[~is_copy[suffix_idx]],
        repeat_idx[~is_copy[suffix_idx]],
    )
    return Occurrences(
        repeat_idx, string_idx[suffix_idx], offset[suffix_idx], length[repeat_idx]
    )


def _sort_suffixes_with_lcp(
    suffixes: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of zero-padded suffixes and the longest common prefix (LCP) lengths of adjacent pairs."""
    # Sort by length first to distinguish padding from real zero bytes.
    by_length = np.argsort(lengths.astype(np.int16), kind="stable")
    suffixes = suffixes[by_length]
    by_bytes = np.argsort(suffixes.view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    order = by_length[by_bytes]
    suffixes = suffixes[by_bytes]
    mismatches = suffixes[1:] != suffixes[:-1]
    lcp = np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), suffixes.shape[1])
    return order, np.minimum(lcp, np.minimum(lengths[order[1:]], lengths[order[:-1]]))


def _iter_lcp_intervals(
    lcp: np.ndarray, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (first suffix, last suffix, depth) for each node of the LCP interval tree, in post-order.

    Depths below ``min_length`` are treated as zero, so the scan only needs to visit positions where the depth changes.
    """
    depths = np.append(np.where(lcp >= min_length, lcp, 0), 0)
    boundaries = np.flatnonzero(np.diff(depths, prepend=0))
    stack = [(0, 0)]
    for suffix_idx, depth in zip(boundaries.tolist(), depths[boundaries].tolist()):
        first = suffix_idx
        while depth < stack[-1][1]:
            first, node_depth = stack.pop()
            yield first, suffix_idx, node_depth
        if depth > stack[-1][1]:
            stack.append((first, depth))
