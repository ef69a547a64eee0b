"""Detect periodic runs: consecutive verbatim repetitions, as produced by looping generators and broken scrapers.

Every word in a run occurs at least once per repetition. A word with fewer occurrences than that in its segment
(initially the whole text) therefore splits the segment, which can make other words too rare in the resulting parts.
Once this pruning converges, little ordinary prose remains, and only the remaining segments are compared with
themselves at every lag. Texts are processed without a shuffle, in roughly O(n log n) time even if they consist of
one long run.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, get, when

from fairtally.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    change_mask,
    lengths_to_offsets,
    row_ids_at,
    offsets_to_row_ids,
    concat_ranges,
    mix64,
)
from fairtally.llm.frames import (
    apply_blockwise,
    sanitize_text,
    struct_array,
    with_struct_fields,
)
from fairtally.llm.words import WHITE_SPACE, build_translation_table, split_words

_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
_ALPHABET = build_translation_table(WHITE_SPACE, lower_case=False)
# Pruning may remove only one word per level. Past this depth, scanning the segment directly finds the same runs faster.
_MAX_DEPTH = 64


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``min_words`` words and is at least ``min_repeats`` times as long as its period."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("a run needs at least three repetitions")

    def shortest(self, period: np.ndarray | int) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


class Spans(NamedTuple):
    """Word ranges, each with the lag (candidate or confirmed period) at which its words repeat."""

    starts: np.ndarray
    ends: np.ndarray
    lags: np.ndarray

    def take(self, indexer: np.ndarray) -> "Spans":
        return Spans(*(field[indexer] for field in self))


def _find_consecutive_ranges(
    positions: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each range of consecutive ``positions`` within a group."""
    range_starts = np.flatnonzero(
        change_mask(positions - np.arange(len(positions)), group_ids)
    )
    return range_starts, np.diff(range_starts, append=len(positions))


def find_candidate_segments(
    ids: np.ndarray, offsets: np.ndarray, rule: RunRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of segments with no word too rare for a run. Every run lies within one of them."""
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    converged = []
    while len(starts) and len(converged) < _MAX_DEPTH:
        positions = concat_ranges(starts, lengths)
        segment_ids = offsets_to_row_ids(lengths_to_offsets(lengths))
        _, inverse, counts = np.unique(
            segment_ids * len(ids) + ids[positions],
            return_inverse=True,
            return_counts=True,
        )
        is_frequent = counts[inverse] >= rule.min_repeats
        positions = positions[is_frequent]
        segment_ids = segment_ids[is_frequent]
        range_starts, sizes = _find_consecutive_ranges(positions, segment_ids)
        is_unchanged = sizes == lengths[segment_ids[range_starts]]
        is_long_enough = sizes >= rule.shortest(1)
        converged.append(
            (
                positions[range_starts[is_long_enough & is_unchanged]],
                sizes[is_long_enough & is_unchanged],
            )
        )
        starts = positions[range_starts[is_long_enough & ~is_unchanged]]
        lengths = sizes[is_long_enough & ~is_unchanged]
    return tuple(map(np.concatenate, zip(*converged, (starts, lengths))))


class _LagScanner:
    """Compares segments with shifted copies of themselves, in batches of increasing lag."""

    def __init__(self, ids: np.ndarray, rule: RunRule) -> None:
        self._ids, self._rule = ids, rule
        self._powers = np.cumprod(np.full(len(ids), GOLDEN_RATIO_64))
        self._hashes = np.zeros(len(ids) + 1, np.uint64)
        np.cumsum(mix64(ids.astype(np.uint64)) * self._powers, out=self._hashes[1:])
        # For each word, the maximum end offset of the runs found so far that start at or before it.
        self._reach = np.zeros(len(ids), np.int64)

    def runs(self, starts: np.ndarray, lengths: np.ndarray) -> Spans:
        results = [Spans(*np.zeros((3, 0), np.int64))]
        min_lag = 1
        while (
            n_lags := np.clip(
                lengths // self._rule.min_repeats - min_lag + 1, 0, min_lag
            )
        ).any():
            lags = concat_ranges(np.full(len(starts), min_lag), n_lags)
            batch = Spans(
                np.repeat(starts, n_lags), np.repeat(starts + lengths, n_lags), lags
            )
            results.append(self._compare(self._promising(batch)))
            if len(results[-1].starts):
                np.maximum.at(self._reach, results[-1].starts, results[-1].ends)
                np.maximum.accumulate(self._reach, out=self._reach)
            min_lag *= 2
        runs = Spans(*map(np.concatenate, zip(*results)))
        return runs.take(np.lexsort((runs.lags, runs.starts)))

    def _promising(self, batch: Spans) -> Spans:
        """Narrow segments to candidate spans where a block's rolling hash matches that of the block one lag later.

        Blocks are short enough that every run contains one. Blocks inside a known run are skipped: a sequence with
        two periods also has their greatest common divisor as a period, so a longer lag would only find the same run.
        """
        widths = (self._rule.shortest(batch.lags) - batch.lags + 1) // 2
        n_blocks = np.maximum((batch.ends - batch.starts - batch.lags) // widths, 0)
        span_ids = offsets_to_row_ids(lengths_to_offsets(n_blocks))
        block_indices = concat_ranges(np.zeros_like(n_blocks), n_blocks)
        width = widths[span_ids]
        lag = batch.lags[span_ids]
        hashes = self._hashes
        start = batch.starts[span_ids] + block_indices * width
        end = start + width
        is_hash_match = (hashes[end] - hashes[start]) * self._powers[lag - 1] == hashes[
            end + lag
        ] - hashes[start + lag]
        hits = np.flatnonzero(is_hash_match & (self._reach[start] < end + lag))

        range_starts, sizes = _find_consecutive_ranges(
            block_indices[hits], span_ids[hits]
        )
        first_hit = hits[range_starts]
        last_hit = hits[range_starts + sizes - 1]
        segments = batch.take(span_ids[first_hit])
        padding = width[first_hit]
        ends = np.minimum(end[last_hit] + segments.lags + padding, segments.ends)
        return Spans(
            np.maximum(start[first_hit] - padding, segments.starts), ends, segments.lags
        )

    def _compare(self, spans: Spans) -> Spans:
        """Find the runs in ``spans`` by exact word comparison."""
        n_pairs = spans.ends - spans.starts - spans.lags
        positions = concat_ranges(spans.starts, n_pairs)
        span_ids = offsets_to_row_ids(lengths_to_offsets(n_pairs))
        is_match = self._ids[positions] == self._ids[positions + spans.lags[span_ids]]
        positions = positions[is_match]
        span_ids = span_ids[is_match]
        range_starts, sizes = _find_consecutive_ranges(positions, span_ids)
        starts = positions[range_starts]
        lags = spans.lags[span_ids[range_starts]]
        return Spans(starts, starts + sizes + lags, lags).take(
            sizes + lags >= self._rule.shortest(lags)
        )


def find_runs_in_texts(texts: pa.Array, rule: RunRule = RunRule()) -> pa.StructArray:
    """Return the ``runs`` and ``collapsed`` form of each text. ``texts`` must not contain nulls."""
    words = split_words(texts, _ALPHABET)
    padded_words = RaggedArray(
        np.frombuffer(words.data, np.uint8), words.gaps
    ).to_binary()
    ids = padded_words.dictionary_encode().indices.to_numpy()
    starts, lengths = find_candidate_segments(ids, words.offsets, rule)
    candidate_positions = concat_ranges(starts, lengths)
    runs = _LagScanner(ids[candidate_positions], rule).runs(
        lengths_to_offsets(lengths)[:-1], lengths
    )
    runs = runs.take(np.argsort(candidate_positions[runs.starts], kind="stable"))
    starts = candidate_positions[runs.starts]
    lengths = runs.ends - runs.starts

    keep_mask = np.ones(len(ids), bool)
    keep_mask[concat_ranges(starts + runs.lags, lengths - runs.lags)] = False
    kept_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(keep_mask)[words.offsets], padded_words.filter(keep_mask)
    )
    collapsed = pc.binary_join(kept_words, pa.scalar(b"", pa.large_binary())).cast(
        pa.string()
    )

    relative_starts = starts - words.offsets[row_ids_at(words.offsets, starts)]
    run_structs = struct_array(
        start=pa.array(relative_starts),
        length=pa.array(lengths),
        period=pa.array(runs.lags),
    )
    runs_per_text = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(starts, words.offsets), pa.int32()), run_structs
    )
    return struct_array(runs=runs_per_text, collapsed=pc.ascii_ltrim(collapsed, " "))


def find_periodic_runs(
    docs: DataFrame, rule: RunRule = RunRule(), text: str = "text"
) -> DataFrame:
    """Add ``runs`` and ``collapsed`` columns computed over each full text, overwriting any existing ones.

    Words are split on ASCII whitespace and compared exactly. Each run has a 0-based word index (``start``), a
    ``length`` and its smallest ``period``, and is maximal: no adjacent word extends it. Runs may overlap or nest, and
    are sorted by start, then period. ``collapsed`` drops the words after the first period of each run and joins the
    rest with single spaces. A null or empty text has no runs and collapses to an empty string. All rows are
    preserved, including duplicates.
    """
    return with_struct_fields(
        docs,
        apply_blockwise(
            lambda texts: find_runs_in_texts(texts, rule),
            _RESULT_SCHEMA,
            sanitize_text(text),
        ),
    )


def strongest_run(runs: Column | str) -> Column:
    """Return the first run with the highest length-to-period ratio (compared exactly), or null if there are none."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)
