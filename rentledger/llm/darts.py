"""Weighted shingle sets and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a Poisson process of points, called darts, in the (weight, rank) plane, so an element has
the same darts in every set. A dart hits a set if its weight is below the element's weight in that set. Each dart is
assigned to one signature position, which stores the lowest-ranked hit. The probability that two signatures match
at a position equals the weighted Jaccard similarity of their sets.

Only the first ``k log k`` hits matter, so a signature costs about ``n + k log k`` hashes rather than ``n * k``.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rentledger.llm.arrays import (
    segment_offsets,
    mix,
    segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
)
from rentledger.llm.texts import EncodedWords, hash_strings


@dataclass(frozen=True)
class WeightedSets:
    """Non-empty sets as flat arrays of hashed ``elements`` and positive ``weights``; ``sizes`` has one entry per set."""

    elements: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_shingles(cls, texts: pa.Array, shingle_size: int) -> Self:
        """Build a set of lowercase word shingles for each text, weighted by ``1 + ln(occurrences)``.

        Log scaling keeps a frequently repeated line from dominating. A text with fewer than ``shingle_size`` words,
        including an empty one, produces a single shingle of all its words.
        """
        words = EncodedWords.of(texts)
        window_hashes, words_remaining = words.windows(
            hash_strings(pc.utf8_lower(words.vocabulary)), shingle_size
        )
        is_shingle = (words_remaining >= 0) | run_starts(words.texts)
        shingle_counts = np.maximum(words.counts - shingle_size + 1, 1)
        shingles = np.zeros(shingle_counts.sum(), np.uint64)
        shingles[np.repeat(words.counts > 0, shingle_counts)] = mix(
            window_hashes[is_shingle]
        )
        for text_shingles in np.split(shingles, segment_offsets(shingle_counts)[1:-1]):
            text_shingles.sort()
        is_first = run_starts(segment_ids(shingle_counts), shingles)
        occurrences = np.diff(np.flatnonzero(is_first), append=len(shingles))
        return cls(
            shingles[is_first],
            1 + np.log(occurrences),
            segment_sums(is_first, shingle_counts),
        )

    def take(self, indices: np.ndarray) -> Self:
        """Return the sets at the given indices."""
        positions = concat_ranges(
            segment_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return type(self)(
            self.elements[positions], self.weights[positions], self.sizes[indices]
        )

    @property
    def totals(self) -> np.ndarray:
        """The total weight of each set."""
        return segment_sums(self.weights, self.sizes)


class WeightedJaccard:
    """Exact weighted Jaccard similarity within a collection of sets."""

    def __init__(self, sets: WeightedSets):
        _, codes, set_counts = np.unique(
            sets.elements, return_inverse=True, return_counts=True
        )
        is_shared = set_counts[codes] > 1
        self._shared = WeightedSets(
            codes[is_shared],
            sets.weights[is_shared],
            segment_sums(is_shared, sets.sizes),
        )
        self._totals = sets.totals
        self._weight_of = np.zeros(len(set_counts))

    def between(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the query set's similarity to each candidate: sum of minimum weights over sum of maximum weights."""
        query = self._shared.take(np.array([query_id]))
        candidates = self._shared.take(candidate_ids)
        self._weight_of[query.elements] = query.weights
        overlap = segment_sums(
            np.minimum(self._weight_of[candidates.elements], candidates.weights),
            candidates.sizes,
        )
        self._weight_of[query.elements] = 0
        return np.where(
            candidate_ids == query_id,
            1,
            overlap / (self._totals[query_id] + self._totals[candidate_ids] - overlap),
        )


def compute_signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Return the hash of the lowest-ranked dart hit for each set and signature position."""
    signatures = np.zeros((len(sets.sizes), num_hashes), np.uint64)
    pending = np.arange(len(sets.sizes))
    expected_hits = num_hashes * (np.log(num_hashes) + 2)
    while len(pending):
        subset = sets.take(pending)
        set_ids, dart_hashes, ranks = _generate_dart_hits(
            subset, expected_hits / subset.totals
        )
        slots = set_ids * num_hashes + ((dart_hashes >> 32) * num_hashes >> 32).astype(
            np.int64
        )
        min_ranks = np.full(len(pending) * num_hashes, np.inf)
        np.minimum.at(min_ranks, slots, ranks)
        min_indices = np.flatnonzero(ranks == min_ranks[slots])
        signatures[pending[set_ids[min_indices]], slots[min_indices] % num_hashes] = (
            dart_hashes[min_indices]
        )
        pending = pending[np.isinf(min_ranks).reshape(-1, num_hashes).any(axis=1)]
        expected_hits *= 2
    return signatures


def _generate_dart_hits(
    sets: WeightedSets, max_rank: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the set index, hash and rank of every dart that hits a set, up to that set's ``max_rank``.

    Each element's weight axis is split into unit-width regions. A region generates darts in rank order with
    exponentially distributed gaps, so it can stop at the first dart beyond the limit.
    """
    region_counts = np.ceil(sets.weights).astype(np.int64)
    element_ids = segment_ids(region_counts)
    region_starts = concat_ranges(0, region_counts)
    set_ids = segment_ids(sets.sizes)[element_ids]
    coverage = sets.weights[element_ids] - region_starts
    dart_hashes = (
        sets.elements[element_ids] + mix(np.arange(region_counts.max()))[region_starts]
    )
    ranks = np.zeros(len(dart_hashes))
    hits = []
    while len(dart_hashes):
        random_bits = mix(dart_hashes)
        ranks = ranks - np.log(((random_bits >> 24).astype(np.int64) + 0.5) / 2**40)
        active = np.flatnonzero(ranks <= max_rank[set_ids])
        random_bits = random_bits[active]
        ranks = ranks[active]
        set_ids = set_ids[active]
        coverage = coverage[active]
        dart_hashes = mix(random_bits)
        is_hit = (random_bits & 0xFFFFFF).astype(np.int64) < coverage * 2**24
        hits.append((set_ids[is_hit], dart_hashes[is_hit], ranks[is_hit]))
    return tuple(np.concatenate(column) for column in zip(*hits))
