"""Utilities for processing a task's Arrow batches as flat numpy arrays."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# 2^64 divided by the golden ratio, the standard multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_ids: np.ndarray) -> Self:
        lengths = self.lengths[row_ids]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[row_ids], lengths)],
            lengths_to_offsets(lengths),
        )

    def joined(self, group_offsets: np.ndarray) -> Self:
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return RaggedArray(self.values, self.offsets[group_offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the row indices of the elements at ``positions``."""
    return np.searchsorted(offsets, positions, "right") - 1


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the first row and every row that differs from the previous one."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is at most ``budget``."""
    boundaries = [
        *np.flatnonzero(change_mask(lengths_to_offsets(sizes)[:-1] // budget)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the minimum of each sliding window in O(log ``window_size``) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit values."""
    for _ in range(2):
        values = values * GOLDEN_RATIO_64
        values ^= values >> np.uint64(32)
    return values


def raw_bytes(strings: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def code_points(texts: pa.Array) -> RaggedArray:
    codepoints = np.frombuffer(
        str(raw_bytes(texts).values, "utf-8").encode("utf-32-le"), np.uint32
    )
    return RaggedArray(codepoints, lengths_to_offsets(pc.utf8_length(texts).to_numpy()))


def list_values(lists: pa.Array) -> RaggedArray:
    """Convert a numeric list array to a ``RaggedArray``, treating null lists as empty and dropping null elements."""
    values = lists.flatten()
    offsets = lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
    if values.null_count:
        offsets = lengths_to_offsets(values.is_valid().to_numpy(zero_copy_only=False))[
            offsets
        ]
    return RaggedArray(values.drop_null().to_numpy(), offsets)
