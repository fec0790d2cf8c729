"""Texts inside a task: cutting Arrow batches to a bounded size, and splitting and hashing words without a row loop."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentledger.llm.arrays import (
    flatten_bytes,
    mix,
    segment_ids,
    concat_ranges,
    batch_slices,
    segment_sums,
)

SLICE_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 512


def clean_text(text: Column | str = "text") -> Column:
    """The text as every operator reads it: null is empty, and broken UTF-8 is replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def estimate_row_bytes(text: Column | str = "text") -> Column:
    """What a row weighs when work is divided. Even an empty text weighs something."""
    return F.greatest(F.octet_length(text), F.lit(_ROW_OVERHEAD_BYTES))


def estimate_block_count(docs: DataFrame, block_bytes: int) -> int:
    """How many blocks of about ``block_bytes`` the texts fill; one at least."""
    return (docs.agg(F.sum(estimate_row_bytes())).first()[0] or 0) // block_bytes + 1


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive groups of whole texts, of about ``limit`` bytes each."""
    return batch_slices(
        np.maximum(pc.binary_length(texts).to_numpy(), _ROW_OVERHEAD_BYTES), limit
    )


def text_udf(
    function: Callable[..., pa.Array], returns: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """A column function of a text and any further columns, computed by ``function`` on slices of bounded size."""

    def in_slices(*columns: pa.Array) -> pa.Array:
        parts = text_slices(columns[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(column[part] for column in columns)) for part in parts]
        )

    # The results do repeat. The flag only keeps the optimizer from copying the call into every filter on them.
    udf = F.arrow_udf(in_slices, returns).asNondeterministic()
    return lambda text, *others: udf(clean_text(text), *others)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string: the sum of a hash of every byte at its position."""
    data, lengths = flatten_bytes(strings)
    return mix(segment_sums(mix(concat_ranges(0, lengths) << 8 | data), lengths))


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of strings end to end, and the length of each."""
    joined = flatten_bytes(strings)[0].tobytes().decode()
    return (
        np.frombuffer(joined.encode("utf-32-le"), np.uint32),
        pc.utf8_length(strings).to_numpy(),
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of some texts, as codes into their vocabulary, so that work on a word is done once."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split non-null texts at ASCII white space."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, parts: pa.ListArray) -> Self:
        """Take the non-empty strings of each list as a text's words."""
        encoded = parts.flatten().dictionary_encode()
        filled = pc.binary_length(encoded.dictionary).to_numpy() > 0
        codes = encoded.indices.to_numpy()
        kept = filled[codes]
        renumbered = (np.cumsum(filled) - 1)[codes[kept]]
        return cls(
            encoded.dictionary.filter(filled),
            renumbered,
            segment_sums(kept, parts.value_lengths().to_numpy()),
        )

    @property
    def texts(self) -> np.ndarray:
        """The number of each word's text."""
        return segment_ids(self.counts)

    def total(self, per_vocabulary_entry: np.ndarray) -> np.ndarray:
        """For each text, the sum of a value over its words."""
        return segment_sums(per_vocabulary_entry[self.codes], self.counts)

    def matches(self, pattern: str) -> np.ndarray:
        """Whether each vocabulary entry contains a match of an RE2 pattern."""
        return pc.match_substring_regex(self.vocabulary, pattern).to_numpy(
            zero_copy_only=False
        )

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash of the ``size`` words from each word on, and how many words of its text follow that window.

        ``hashes`` has one value per vocabulary entry. A window that runs past the end of its text has a negative
        count, and its hash covers only the words that are there.
        """
        following = (
            np.repeat(self.counts, self.counts) - concat_ranges(0, self.counts) - 1
        )
        words = hashes[self.codes]
        last_words = np.flatnonzero(following == 0)
        window = words
        for _ in range(size - 1):
            rest = mix(np.roll(window, -1))
            rest[last_words] = 0
            window = words + rest
        return window, following - (size - 1)

    def in_repeated_window(self, size: int) -> np.ndarray:
        """Whether each word lies in a window of ``size`` words that its text holds twice or more."""
        window, following = self.windows(mix(np.arange(len(self.vocabulary))), size)
        starts = np.flatnonzero(following >= 0)
        keys = mix(window[starts]) + self.texts[starts].astype(np.uint64)
        _, kind, copies = np.unique(keys, return_inverse=True, return_counts=True)
        covered = np.zeros(len(self.codes), bool)
        covered[starts[copies[kind] > 1, None] + np.arange(size)] = True
        return covered

    def seen_before(self) -> np.ndarray:
        """Whether each word equals an earlier word of its text."""
        seen = np.ones(len(self.codes), bool)
        seen[
            np.unique(
                self.texts * len(self.vocabulary) + self.codes, return_index=True
            )[1]
        ] = False
        return seen
