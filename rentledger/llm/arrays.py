"""NumPy and Arrow helpers for ragged arrays: variable-length segments stored in one flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 finalizer."""
    hashes = values.astype(np.uint64)
    hashes += 0x9E3779B97F4A7C15
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = segment_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to zero."""
    totals = np.zeros(
        (len(lengths), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    non_empty = lengths > 0
    totals[non_empty] = np.add.reduceat(
        values, segment_offsets(lengths)[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def ranks_in_runs(*keys: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its run of equal keys."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(run_starts(*keys)), append=len(keys[0]))
    )


def look_up(keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the value for each query key, or zero if it is not found. ``keys`` must be sorted."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[indices] * (keys[indices] == query_keys)


def batch_slices(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Batch consecutive segments into slices of about ``target_size`` elements, without splitting a segment."""
    starts = np.flatnonzero(
        run_starts(segment_offsets(lengths)[:-1] // target_size)
    ).tolist()
    return (
        slice(start, end) for start, end in zip(starts, [*starts[1:], len(lengths)])
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-value byte lengths of a non-null string or binary array."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]], np.diff(
        offsets
    )


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one Arrow binary value."""
    offsets = segment_offsets(lengths * values.itemsize).astype(np.int32)
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), data]
    )


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each non-negative integer as a big-endian varint, with 7 data bits and a continuation bit per byte."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), values, "right")
    remaining_bytes = np.repeat(widths - 1, widths) - concat_ranges(0, widths)
    encoded = (
        np.repeat(values, widths) >> 7 * remaining_bytes & 0x7F
        | (remaining_bytes > 0) << 7
    )
    return to_binary_array(encoded.astype(np.uint8), widths)


def decode_varints(encoded: pa.Array) -> np.ndarray:
    """Decode binary values, each holding any number of varints from ``encode_varints``, into one flat array."""
    data = flatten_bytes(encoded)[0]
    ends = np.flatnonzero(data < 0x80)
    values = data[ends].astype(np.int64)
    pending = np.flatnonzero(data[ends - 1] >= 0x80)
    shift = 1
    while len(pending):
        values[pending] |= (data[ends[pending] - shift] & 0x7F).astype(
            np.int64
        ) << 7 * shift
        shift += 1
        pending = pending[data[ends[pending] - shift] >= 0x80]
    return values


def concat_segments(strings: pa.Array, lengths: np.ndarray) -> pa.Array:
    """Concatenate the strings in each segment into one binary value."""
    data, sizes = flatten_bytes(strings)
    return to_binary_array(data, segment_sums(sizes, lengths))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(segment_offsets(lengths).astype(np.int32), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per matrix row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
