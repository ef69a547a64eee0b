"""Multi-pattern search based on Wu and Manber, "A fast algorithm for multi-pattern searching" (1994).

A cursor reads only the block of bytes ending at its position. A shift table gives the distance it can skip before
any pattern could end. Where the shift is zero, the hash of that suffix selects a bucket of patterns, which are
compared with the text directly. The text is split into lanes whose cursors advance together in vectorized steps.
"""

from collections.abc import Iterator

import numpy as np

from fairtally.llm.arrays import GOLDEN_RATIO_64, slice_by_budget, concat_ranges, mix64
from fairtally.llm.words import Words

_LANE_BYTES = 512
_MAX_WINDOW_BYTES = 64
_COMPARISON_BATCH_SIZE = 1 << 20


class PatternSet:
    """Search patterns given as byte ranges of ``source.data``."""

    def __init__(self, source: Words, starts: np.ndarray, ends: np.ndarray) -> None:
        self._source = source
        self._starts = starts
        self._sizes = ends - starts
        # A table's shortest pattern limits its shifts, so group patterns of similar length into the same table.
        size_classes = np.log2(np.minimum(self._sizes, _MAX_WINDOW_BYTES // 2)).astype(
            int
        )
        self._tables = [
            _ShiftTable(
                source, np.flatnonzero(size_classes == size_class), ends, self._sizes
            )
            for size_class in np.unique(size_classes)
        ]

    def search(self, text: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match in ``text.data``, including overlapping ones."""
        matches = [np.empty((2, 0), np.int64)]
        for table in self._tables:
            matches += [
                self._confirm(text, ends, patterns)
                for ends, patterns in table.candidates(text)
            ]
        return tuple(np.hstack(matches))

    def _confirm(
        self, text: Words, ends: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        """Verify candidates eight bytes at a time, rejecting each at its first mismatch."""
        sizes = self._sizes[patterns]
        starts = ends - sizes
        is_match = starts >= 0
        pending, offset = np.flatnonzero(is_match), 0
        while len(pending):
            remaining = sizes[pending] - offset
            expected = self._source.load(
                self._starts[patterns[pending]] + offset, remaining
            )
            is_match[pending] = (
                text.load(starts[pending] + offset, remaining) == expected
            )
            pending = pending[is_match[pending] & (remaining > 8)]
            offset = offset + 8
        return np.stack([starts[is_match], patterns[is_match]])


class _ShiftTable:
    """Shift table and hash buckets over the last ``_reach`` bytes of a subset of the patterns."""

    def __init__(
        self,
        source: Words,
        patterns: np.ndarray,
        all_ends: np.ndarray,
        all_sizes: np.ndarray,
    ) -> None:
        ends = all_ends[patterns]
        self._reach = int(min(all_sizes[patterns].min(), _MAX_WINDOW_BYTES))
        self._block = min(8, (self._reach + 1) // 2)
        max_shift = self._reach - self._block + 1
        # Allocate about 64 slots per block, since hash collisions shorten shifts.
        self._bits = min(
            26, (64 * min(len(patterns) * max_shift, len(source.data))).bit_length()
        )
        self._shifts = np.full(1 << self._bits, max_shift, np.uint8)
        for shift in reversed(range(max_shift)):
            self._shifts[self._slots(source, ends - shift)] = shift
        keys = self._bucket_keys(source, ends)
        order = np.argsort(keys)
        self._keys = keys[order]
        self._patterns = patterns[order]

    def _slots(self, text: Words, ends: np.ndarray) -> np.ndarray:
        return (
            text.load(ends - self._block, self._block) * GOLDEN_RATIO_64
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    def _bucket_keys(self, text: Words, ends: np.ndarray) -> np.ndarray:
        """Hash the suffix block and combine it with the prefix block, because many phrases share a suffix."""
        return mix64(text.load(ends - self._block, self._block)) ^ text.load(
            ends - self._reach, self._block
        )

    def candidates(self, text: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (end position, pattern index) pairs in batches of bounded size."""
        ends = self._stops(text)
        keys = self._bucket_keys(text, ends)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        for batch in slice_by_budget(bucket_sizes, _COMPARISON_BATCH_SIZE):
            yield np.repeat(ends[batch], bucket_sizes[batch]), self._patterns[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]

    def _stops(self, text: Words) -> np.ndarray:
        """Scan the text and return the positions where the shift is zero."""
        scan_end = text.gaps[-1] + 2
        cursors = np.arange(self._reach, scan_end, _LANE_BYTES)
        lane_ends = np.minimum(cursors + _LANE_BYTES, scan_end)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(text, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidate_ends)
