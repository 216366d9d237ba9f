"""Vectorized helpers that treat a batch of texts as one flat byte buffer to avoid per-word loops.

Throughout, ``offsets`` are n + 1 ascending positions that split a flat array into n rows.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

# 2 ** 64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The flattened words of a batch of texts, with each text's word offsets in ``bounds``."""

    values: pa.Array
    bounds: np.ndarray


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for each byte in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Map bytes through a table of 256 one-byte values, several times faster than ``table[data]``."""
    return np.frombuffer(bytearray(data).translate(table.tobytes()), table.dtype)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and its row offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row offsets. The inverse of :func:`flat_bytes`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_pylist(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list."""
    return values.to_numpy(zero_copy_only=False).tolist()


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return each list's offsets into the flattened elements, treating null lists as empty."""
    return lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


def get_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_per_row(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each row."""
    counts = np.zeros(len(offsets) - 1, np.int64)
    non_empty = np.diff(offsets) > 0
    counts[non_empty] = np.add.reduceat(mask, offsets[:-1][non_empty], dtype=np.int32)
    return counts


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first is always true."""
    is_changed = np.ones(len(values), bool)
    is_changed[1:] = values[1:] != values[:-1]
    return is_changed


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[changes(sorted_values)]


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs of true values, split at ``offsets``."""
    same_run = np.zeros(len(mask) + 1, bool)
    same_run[1:-1] = mask[1:] & mask[:-1]
    same_run[offsets] = False
    return (
        np.flatnonzero(mask & ~same_run[:-1]),
        np.flatnonzero(mask & ~same_run[1:]) + 1,
    )


def extract_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Extract ascending, non-overlapping spans of ``data`` as a binary array."""
    spans_and_gaps = to_binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return spans_and_gaps.take(np.arange(0, 2 * len(starts), 2))


def split_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Split each row into words, defined as runs of bytes where ``word_mask`` is true."""
    starts, ends = runs(word_mask, offsets)
    return Words(extract_spans(data, starts, ends), np.searchsorted(starts, offsets))


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield row slices with a total size of at most ``max_size``. A larger row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end
