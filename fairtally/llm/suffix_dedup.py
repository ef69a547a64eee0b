"""Exact deduplication of repeated passages, using a sparse word-level suffix array over the whole corpus.

1. In every window of ``min_words`` words, the seed of ``seed_words`` words with the smallest hash is the minimiser
   (Roberts et al., 2004). Only suffixes that start at a minimiser are retained, about one in twenty. Selection
   depends only on content, so identical windows retain a suffix at the same offset.
2. Each suffix is truncated at the end of its last window and carries left context from the start of its first.
   It is dropped if its seed is unique, and shuffled without its text if it duplicates an earlier one in its batch.
3. Suffixes are partitioned by seed, with hot seeds salted, and sorted by seed and text within each partition.
4. Comparing neighbours extends each match to the right: suffixes with a common prefix of n words are adjacent.
   Within these runs, matches are extended left one word at a time. A match that reaches ``min_words`` is a repeat.
5. A heavily duplicated passage spans several partitions or batches. Each marks all but its earliest occurrence as
   duplicates locally, and only those earliest occurrences are compared globally.
"""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    inline,
    lag,
    lead,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from fairtally.llm.arrays import (
    GOLDEN_RATIO_64,
    change_mask,
    list_values,
    row_ids_at,
    slice_by_budget,
    concat_ranges,
    mix64,
    sliding_minimum,
)
from fairtally.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    iter_text_blocks,
)
from fairtally.llm.passages import (
    Span,
    remove_duplicate_spans,
    partition_by_document_key,
)
from fairtally.llm.words import WHITE_SPACE, Words, build_translation_table, split_words
from fairtally.workspace import materialize

_ALPHABET = build_translation_table(WHITE_SPACE, lower_case=False)
_WORD = re.compile(r"\S+", re.ASCII)
_SUFFIX_BATCH_BYTES = 1 << 22
# Only the hottest seeds are broadcast. Any other seed has at most 1/65,536 of all suffixes and is not salted.
_MAX_HOT_SEEDS = 1 << 16
_SEED_SCHEMA = "doc long, version long, place int, seed long"
_MARK_SCHEMA = (
    "doc long, version long, start int, end int, is_copy boolean, is_repeated boolean"
)
_SUFFIX_SCHEMA = f"{_MARK_SCHEMA}, place int, seed long, suffix binary, lead_in binary"
_MATCH_SCHEMA = f"{_MARK_SCHEMA}, digest binary"


@dataclass(frozen=True)
class RepeatRule:
    """Deduplication settings. A passage must have at least ``min_words`` words to count as a repeat.

    The other settings do not affect the results. Shorter seeds retain fewer suffixes, but recur more often by chance.
    The suffixes of a hot seed are salted into groups of about ``part_suffixes`` for sorting.
    """

    min_words: int = 50
    seed_words: int = 12
    part_suffixes: int = 10_000

    def __post_init__(self) -> None:
        if not 1 <= self.seed_words <= self.min_words or self.part_suffixes < 1:
            raise ValueError(
                "seed_words must be from 1 to min_words, and part_suffixes positive"
            )

    @property
    def seeds_per_window(self) -> int:
        return self.min_words - self.seed_words + 1


def remove_repeated_passages(
    docs: DataFrame,
    rule: RepeatRule = RepeatRule(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every run of ``rule.min_words`` words that also occurs earlier, by integer ``id`` and then position.

    Words are split on ASCII whitespace and compared exactly. Returns, per input row, ``id``, ``n_repeated`` (code
    points in repeated passages, first occurrences included), ``n_removed``, the ``removed`` spans (code points,
    end exclusive) and the remaining ``text``. Other columns are ignored.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text count as one document and
    get the same result. For self-overlapping text, such as one word repeated a thousand times, one period is kept.
    """
    unique_seeds, hot_seeds = _compute_seed_stats(
        docs.select(*document_key(id, text), sanitize_text(text).alias("text")), rule
    )
    texts = partition_by_document_key(docs, id, text)
    row_num = row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(*DOCUMENT_KEY)
    )
    deduped = (
        texts.join(unique_seeds, DOCUMENT_KEY, "left")
        .withColumn("turn", row_num)
        .filter(col("turn") == 1)
    )
    suffixes = deduped.mapInArrow(partial(_extract_suffixes, rule=rule), _SUFFIX_SCHEMA)
    suffixes = suffixes.join(broadcast(hot_seeds), "seed", "left").fillna(
        1, ["n_parts"]
    )
    salt = pmod(xxhash64(*DOCUMENT_KEY, "place"), col("n_parts"))
    suffix_array = suffixes.repartition("seed", salt).sortWithinPartitions(
        "seed", "suffix"
    )
    matches = suffix_array.mapInArrow(partial(_find_matches, rule=rule), _MATCH_SCHEMA)
    return remove_duplicate_spans(
        texts, _resolve_cross_batch_matches(matches), _locate_words, id
    )


def _compute_seed_stats(
    texts: DataFrame, rule: RepeatRule
) -> tuple[DataFrame, DataFrame]:
    """Return the positions of globally unique seeds per document, and the hot seeds with their ``n_parts``."""
    frequency = col("uses")
    location_aggs = (F.min(column).alias(column) for column in (*DOCUMENT_KEY, "place"))
    seeds = texts.mapInArrow(partial(_extract_seeds, rule=rule), _SEED_SCHEMA)
    seeds = seeds.groupBy("seed").agg(count("*").alias("uses"), *location_aggs)
    hot_seed = struct("seed", ceil(frequency / rule.part_suffixes).alias("n_parts"))
    # Store each hot seed under an arbitrary document key so that one small table provides both outputs.
    stats = (
        seeds.filter((frequency == 1) | (frequency > rule.part_suffixes))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            collect_list(when(frequency == 1, col("place"))).alias("lone"),
            collect_list(when(frequency > 1, hot_seed)).alias("crowds"),
        )
    )
    stats = materialize(stats)
    return stats.drop("crowds"), stats.select(inline("crowds")).orderBy(
        desc("n_parts")
    ).limit(_MAX_HOT_SEEDS)


class _Minimisers(NamedTuple):
    """Each minimiser's word index within a block, the word range of the windows that selected it, and its hash."""

    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray


def _find_minimisers(words: Words, rule: RepeatRule) -> _Minimisers:
    # Hash each word by its length, head and tail. A collision only retains an extra suffix that will not match.
    starts = words.gaps[:-1] + 1
    lengths = np.diff(words.gaps) - 1
    heads = words.load(starts, lengths)
    tails = words.load(starts + np.maximum(lengths - 8, 0), lengths)
    hashes = mix64(mix64(heads + lengths.view(np.uint64)) + tails)
    seeds = np.zeros(max(len(hashes) - rule.seed_words + 1, 0), np.uint64)
    for offset in range(rule.seed_words):
        seeds = seeds * GOLDEN_RATIO_64 + hashes[offset:][: len(seeds)]

    # Pack the position into the low bits so the minimum identifies the leftmost smallest seed.
    sort_keys = seeds >> np.uint64(32) << np.uint64(32) | np.arange(
        len(seeds), dtype=np.uint64
    )
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts - rule.min_words + 1, 0)
    )
    min_positions = (
        sliding_minimum(sort_keys, rule.seeds_per_window)[window_starts]
        .astype(np.uint32)
        .astype(np.int64)
    )
    is_first = change_mask(min_positions)
    positions = min_positions[is_first]
    ends = window_starts[np.roll(is_first, -1)] + rule.min_words
    # Minimiser hashes are biased towards small values, so rehash them to cover the full range.
    return _Minimisers(
        positions, window_starts[is_first], ends, mix64(seeds[positions])
    )


def _keys(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {column: batch[column].take(rows) for column in DOCUMENT_KEY}


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        words = split_words(texts, _ALPHABET)
        minimisers = _find_minimisers(words, rule)
        rows = row_ids_at(words.offsets, minimisers.places)
        positions = (minimisers.places - words.offsets[rows]).astype(np.int32)
        yield pa.record_batch(
            {
                **_keys(block, rows),
                "place": positions,
                "seed": minimisers.seeds.view(np.int64),
            }
        )


def _extract_suffixes(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    for block, texts in iter_text_blocks(batches):
        words = split_words(texts, _ALPHABET)
        minimisers = _find_minimisers(words, rule)
        singletons = list_values(block["lone"])
        shared = np.flatnonzero(
            ~np.isin(
                minimisers.places,
                np.repeat(words.offsets[:-1], singletons.lengths) + singletons.values,
            )
        )
        for chunk in slice_by_budget(
            words.gaps[minimisers.ends[shared]] - words.gaps[minimisers.starts[shared]],
            _SUFFIX_BATCH_BYTES,
        ):
            yield _build_suffix_batch(
                block,
                words,
                _Minimisers(*(column[shared[chunk]] for column in minimisers)),
            )


def _build_suffix_batch(
    block: pa.RecordBatch, words: Words, minimisers: _Minimisers
) -> pa.RecordBatch:
    """Build a ``_SUFFIX_SCHEMA`` batch, marking all but the earliest of any identical spans as duplicates."""
    rows = row_ids_at(words.offsets, minimisers.places)
    keys = _keys(block, rows)
    phrase_ids = (
        pa.array(words.phrases(minimisers.starts, minimisers.ends), pa.binary())
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort(
        (
            minimisers.places,
            keys["version"].to_numpy(),
            keys["doc"].to_numpy(),
            phrase_ids,
        )
    )
    is_copy = ~change_mask(phrase_ids[order])[np.argsort(order)]

    start, end, position = (
        np.stack([minimisers.starts, minimisers.ends, minimisers.places])
        - words.offsets[rows]
    ).astype(np.int32)
    # Known duplicates need no further comparison, so synthetic seeds spread them evenly across partitions.
    synthetic_seeds = mix64(
        (keys["version"].to_numpy() ^ keys["doc"].to_numpy() << 32 ^ position).view(
            np.uint64
        )
    )
    span_columns = {
        "start": start,
        "end": end,
        "is_copy": is_copy,
        "is_repeated": np.bincount(phrase_ids)[phrase_ids] > 1,
    }
    suffix_columns = {
        "place": position,
        "seed": np.where(is_copy, synthetic_seeds, minimisers.seeds).view(np.int64),
        "suffix": pa.array(
            words.phrases(minimisers.places, minimisers.ends, closed=True),
            pa.binary(),
            mask=is_copy,
        ),
        "lead_in": pa.array(
            words.phrases(minimisers.starts, minimisers.places, closed=True),
            pa.binary(),
            mask=is_copy,
        ),
    }
    return pa.record_batch(keys | span_columns | suffix_columns)


def _build_word_matrix(
    phrases: pa.Array, width: int, *, backwards: bool = False
) -> np.ndarray:
    """Dictionary-encode each phrase as a row of word ids, padded with -1."""
    words = pc.split_pattern(phrases, b" ")
    offsets = words.offsets.to_numpy()
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    counts = np.diff(offsets) - 1
    positions = np.arange(width)
    indices = (
        offsets[1:, None] - 2 - positions
        if backwards
        else offsets[:-1, None] + positions
    )
    return np.where(
        positions < counts[:, None], word_ids.take(indices, mode="clip"), -1
    )


def _find_matches(
    batches: Iterator[pa.RecordBatch], rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        resolved = batch.drop_columns(
            ["place", "seed", "suffix", "lead_in", "n_parts"]
        ).filter(batch["is_repeated"])
        yield resolved.append_column("digest", pa.nulls(len(resolved), pa.binary()))
        if len(unresolved := batch.filter(pc.invert(batch["is_copy"]))):
            yield from _find_matches_in_batch(unresolved, rule)


def _find_matches_in_batch(
    batch: pa.RecordBatch, rule: RepeatRule
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats in a sorted batch of suffixes, plus digests of windows that may recur in other batches."""
    right_words = _build_word_matrix(batch["suffix"], rule.min_words + 1)
    left_words = _build_word_matrix(
        batch["lead_in"], rule.seeds_per_window, backwards=True
    )
    positions = batch["place"].to_numpy()
    occurrence_rank = np.argsort(
        np.lexsort((positions, batch["version"].to_numpy(), batch["doc"].to_numpy()))
    )
    lcp_lengths = np.append(
        0,
        ((right_words[1:] == right_words[:-1]) & (right_words[1:] >= 0)).argmin(axis=1),
    )
    seeds = batch["seed"].to_numpy()
    may_span_batches = (
        (seeds == seeds[0]) | (seeds == seeds[-1]) | (batch["n_parts"].to_numpy() > 1)
    )

    def build_matches(
        rows: np.ndarray,
        max_lookback: np.ndarray,
        min_lookback: np.ndarray,
        is_copy: bool,
        is_repeated,
        digests: pa.Array,
    ):
        starts = (positions[rows] - max_lookback).astype(np.int32)
        ends = (positions[rows] - min_lookback + rule.min_words).astype(np.int32)
        flags = {
            "is_copy": np.full(len(rows), is_copy),
            "is_repeated": np.full(len(rows), is_repeated),
        }
        return pa.record_batch(
            {
                **_keys(batch, rows),
                "start": starts,
                "end": ends,
                **flags,
                "digest": digests,
            }
        )

    # Column ``lookback`` of each mask refers to the window that starts that many words before the suffix.
    copy_mask, original_mask = np.zeros((2, len(batch), rule.seeds_per_window), bool)
    rows, context_ids = np.arange(len(batch)), np.zeros(len(batch), np.int64)
    for lookback in range(rule.seeds_per_window):
        lookahead = rule.min_words - lookback
        is_complete = right_words[rows, lookahead - 1] >= 0
        window_ids = (
            np.cumsum(lcp_lengths < lookahead)[rows[is_complete]] * len(batch)
            + context_ids[is_complete]
        )
        order = np.argsort(window_ids * len(batch) + occurrence_rank[rows[is_complete]])
        sorted_rows = rows[is_complete][order]
        is_first = change_mask(window_ids[order])
        copy_mask[sorted_rows[~is_first], lookback] = True
        original_mask[sorted_rows[is_first & ~np.roll(is_first, -1)], lookback] = True
        if len(unresolved := sorted_rows[is_first & may_span_batches[sorted_rows]]):
            digests = _hash_windows(batch.take(unresolved), lookback, lookahead)
            yield build_matches(unresolved, lookback, lookback, False, False, digests)

        can_extend = left_words[rows, lookback] >= 0
        rows = rows[can_extend]
        context_ids = np.unique(
            context_ids[can_extend] << 32 | left_words[rows, lookback],
            return_inverse=True,
        )[1]

    # All windows of a suffix overlap at its seed, so the windows in each mask merge into one span.
    for is_copy, mask in ((True, copy_mask), (False, original_mask)):
        rows = np.flatnonzero(mask.any(axis=1))
        max_lookback, min_lookback = rule.seeds_per_window - 1 - mask[
            rows, ::-1
        ].argmax(axis=1), mask[rows].argmax(axis=1)
        yield build_matches(
            rows,
            max_lookback,
            min_lookback,
            is_copy,
            True,
            pa.nulls(len(rows), pa.binary()),
        )


def _hash_windows(suffixes: pa.RecordBatch, lookback: int, lookahead: int) -> pa.Array:
    digests = []
    for left_context, suffix in zip(
        suffixes["lead_in"].to_pylist(), suffixes["suffix"].to_pylist()
    ):
        left_words = left_context.split()
        window = b" ".join(
            left_words[len(left_words) - lookback :] + suffix.split()[:lookahead]
        )
        digests.append(hashlib.blake2b(window, digest_size=16).digest())
    return pa.array(digests, pa.binary())


def _resolve_cross_batch_matches(matches: DataFrame) -> DataFrame:
    """Match windows across batches by digest. Each batch emits at most one row per digest."""
    null_salt = when(col("digest").isNull(), xxhash64(*DOCUMENT_KEY, "start"))
    digest_window = Window.partitionBy("digest", null_salt).orderBy(
        *DOCUMENT_KEY, "start"
    )
    has_previous = lag("digest").over(digest_window).isNotNull()
    is_repeated = (
        col("is_repeated")
        | has_previous
        | lead("digest").over(digest_window).isNotNull()
    )
    return matches.withColumns(
        {"is_copy": col("is_copy") | has_previous, "is_repeated": is_repeated}
    ).filter("is_repeated")


def _locate_words(text: str, starts: np.ndarray, ends: np.ndarray) -> list[Span]:
    word_spans = [match.span() for match in _WORD.finditer(text)] if len(starts) else []
    return [
        (word_spans[start][0], word_spans[end - 1][1])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
