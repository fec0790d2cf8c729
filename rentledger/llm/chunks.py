"""Zero-copy text splitting with dictionary encoding, so each distinct chunk is processed only once."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from rentledger.llm.arrays import segment_offsets, flatten_bytes, batch_slices

# Per-slice arrays fit in the CPU cache, whereas each shard-sized array needs new memory pages from the OS.
_SLICE_BYTES = 1 << 18
_SLICE_CHUNKS = 1 << 15


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded text chunks. ``codes`` index into ``distinct``; ``counts`` holds the chunk count per text."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        boundary_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> Self:
        """Split non-null texts before each byte flagged by ``boundary_fn``, given a batch's bytes and text lengths."""
        data, lengths = flatten_bytes(texts)
        text_offsets = segment_offsets(lengths)
        starts = []
        counts = np.zeros(len(texts), np.int64)
        for batch in batch_slices(lengths, _SLICE_BYTES):
            batch_offsets = text_offsets[batch.start : batch.stop + 1]
            is_boundary = boundary_fn(
                data[batch_offsets[0] : batch_offsets[-1]], lengths[batch]
            )
            is_boundary[
                batch_offsets[batch_offsets < batch_offsets[-1]] - batch_offsets[0]
            ] = True
            batch_starts = np.flatnonzero(is_boundary) + batch_offsets[0]
            counts[batch] = np.diff(np.searchsorted(batch_starts, batch_offsets))
            starts.append(batch_starts.astype(np.int32))
        chunk_offsets = np.concatenate([*starts, text_offsets[-1:]], dtype=np.int32)
        chunks = pa.StringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        encoded = chunks.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), counts)

    def in_slices(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Iterate over consecutive batches of whole texts, yielding each batch's slice and chunk codes."""
        offsets = segment_offsets(self.counts)
        return (
            (batch, self.codes[offsets[batch.start] : offsets[batch.stop]])
            for batch in batch_slices(self.counts, _SLICE_CHUNKS)
        )
