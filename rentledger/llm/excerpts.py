"""Split texts into overlapping excerpts so that identical passages can be shuffled to the same partition.

A *window* is any ``min_length`` consecutive bytes of a document. Each window has an *anchor*, a substring selected
using only the window's own bytes (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Identical windows
therefore have identical anchors, regardless of position. Adjacent windows usually share an anchor, and each such
run of windows forms an *excerpt*. Every window belongs to exactly one excerpt.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rentledger.llm.arrays import (
    segment_offsets,
    flatten_bytes,
    mix,
    segment_ids,
    concat_ranges,
    run_starts,
)

MIN_WINDOW_BYTES = 16
MAX_WINDOW_BYTES = 256
_SEED_BYTES = 7
_STEP = 1 << 16


@dataclass(frozen=True)
class Excerpts:
    """Excerpts of the texts concatenated in ``data``. Each excerpt's ``key`` is the hash of its anchor."""

    data: np.ndarray
    text_borders: np.ndarray
    min_length: int
    start: np.ndarray
    length: np.ndarray
    key: np.ndarray
    single: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_length: int) -> Self:
        """Split texts into excerpts. Texts shorter than ``min_length`` bytes produce none."""
        text_bytes, text_lengths = flatten_bytes(texts)
        data = np.concatenate([text_bytes, np.zeros(2 * min_length + 8, np.uint8)])
        text_offsets = segment_offsets(text_lengths)
        changes, anchors = _find_anchor_changes(data, len(text_bytes), min_length)
        start = np.sort(np.concatenate([changes, text_offsets[:-1][text_lengths > 0]]))
        start = start[run_starts(start)]
        text_end = text_offsets[np.searchsorted(text_offsets, start, "right")]
        length = (
            np.minimum(np.append(start[1:], len(text_bytes)) + min_length - 1, text_end)
            - start
        )
        start = start[length >= min_length]
        length = length[length >= min_length]
        anchor_start = anchors[np.searchsorted(changes, start, "right") - 1]
        key = _hash_at(
            data, anchor_start, min_length - _count_anchor_offsets(min_length) + 1
        )
        return cls(
            data, text_offsets, min_length, start, length, key, np.zeros(len(key), bool)
        )

    def where(self, selection: np.ndarray) -> Self:
        """Select excerpts by boolean mask or index array."""
        return replace(
            self,
            **{
                name: getattr(self, name)[selection]
                for name in ("start", "length", "key", "single")
            }
        )

    def split(self, mask: np.ndarray) -> Self:
        """Explode the excerpts selected by ``mask`` into ``single`` windows, each keyed by a hash of all its bytes."""
        split_counts = np.where(mask, self.length - self.min_length + 1, 1)
        excerpt_ids = segment_ids(split_counts)
        start = concat_ranges(self.start, split_counts)
        length = self.length[excerpt_ids]
        key = self.key[excerpt_ids]
        is_single = mask[excerpt_ids]
        length[is_single] = self.min_length
        key[is_single] = _hash_at(self.data, start[is_single], self.min_length)
        return replace(self, start=start, length=length, key=key, single=is_single)

    def padded(self, width: int) -> np.ndarray:
        """Return one row of bytes per excerpt, zero-padded to ``width``."""
        return sliding_window_view(self.data, width)[self.start] * (
            np.arange(width) < self.length[:, None]
        )

    def kinds(self) -> np.ndarray:
        """Return a content hash per excerpt, combining its key, its length and the bytes on either side of the anchor."""
        flank_length = max(_count_anchor_offsets(self.min_length), 8)
        left = _hash_at(self.data, self.start, flank_length)
        right = _hash_at(
            self.data, self.start + self.length - flank_length, flank_length
        )
        return mix(mix(self.key + self.length.astype(np.uint64)) ^ left) ^ right

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given position in ``data``."""
        return np.searchsorted(self.text_borders, positions, "right") - 1


def _count_anchor_offsets(min_length: int) -> int:
    """Return the number of possible anchor offsets in a window, which is half its number of seeds."""
    return (min_length - _SEED_BYTES + 1) // 2


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """View the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def _hash_at(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    blocks = _sliding_uint64(data)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix(hashes ^ blocks[starts + offset])
    return hashes


def _find_anchor_changes(
    data: np.ndarray, num_windows: int, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions at which the anchor changes, and the start positions of the new anchors.

    A window's anchor offset is the offset of its minimum-hash seed, modulo the number of possible anchor offsets.
    """
    num_offsets = _count_anchor_offsets(min_length)
    num_seeds = 2 * num_offsets
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    prev_anchor_start = -1
    for chunk_start in range(0, num_windows, _STEP):
        chunk_size = min(_STEP, num_windows - chunk_start)
        minima = _sliding_uint64(data)[
            chunk_start : chunk_start + chunk_size + num_seeds - 1
        ] << (64 - 8 * _SEED_BYTES)
        # Pack the position into the low bits so the minimum also gives the argmin, with ties going to the leftmost seed.
        minima = (mix(minima) >> 21 << 20).view(np.int64) | np.arange(len(minima))
        width = 1
        while width < num_seeds:
            step = min(width, num_seeds - width)
            minima = np.minimum(minima[:-step], minima[step:])
            width += step
        seed_start = minima & 0xFFFFF
        anchor_start = (
            chunk_start
            + seed_start
            - num_offsets * (seed_start - np.arange(chunk_size) >= num_offsets)
        )
        change_indices = np.flatnonzero(
            np.diff(anchor_start, prepend=prev_anchor_start)
        )
        changes.append(chunk_start + change_indices)
        anchors.append(anchor_start[change_indices])
        prev_anchor_start = anchor_start[-1]
    return np.concatenate(changes), np.concatenate(anchors)
