"""Remove repeated substrings using content-defined chunking.

A rolling gear hash, ``h = (h << 1) + GEAR_TABLE[character]``, is computed over each text. At 16 bits it depends only
on the last 16 characters. Chunk boundaries are local minima of the hash within ``radius`` characters. Unlike a bit
mask, this enforces a minimum chunk size without counting from the previous boundary, so an insertion shifts only
nearby boundaries. Chunks are deduplicated by digest across the corpus, and sufficiently long runs of duplicate
chunks are removed. No word boundaries are needed, so this also works for Chinese text and source code.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, cume_dist, rank, when

from fairtally.llm.arrays import (
    RaggedArray,
    change_mask,
    code_points,
    row_ids_at,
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

HASH_WINDOW = 16
GEAR_TABLE = mix64(np.arange(1, (1 << 16) + 1, dtype=np.uint64)).astype(np.uint16)
_CHUNK_SCHEMA = "doc long, version long, start int, end int, digest long, is_copy boolean, is_repeated boolean"
_REST_OF_WORD = re.compile(r"(\S{0,24}\s+)?")
_WHITE_SPACE = re.compile(r"\s*")


@dataclass(frozen=True)
class ChunkingRule:
    """Chunking settings: chunks exceed ``radius`` characters, average about twice that and are capped at ``max_chars``.

    Duplicate chunks count only in runs of at least ``min_run`` characters, which avoids false positives from common
    phrases and isolated 64-bit digest collisions. About 80 characters of a repeated passage go unmatched across its
    two ends, where boundaries depend on the surrounding text. The defaults therefore detect most passages of 200
    characters and nearly all of 250 or more.
    """

    radius: int = 16
    max_chars: int = 256
    min_run: int = 96


def remove_repeated_chunks(
    docs: DataFrame,
    rule: ChunkingRule = ChunkingRule(),
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove runs of previously seen chunks, ordered by integer ``id`` and then position, without splitting words.

    Returns one row per input row with ``id``, ``n_repeated`` (code points in runs of repeated chunks, including first
    occurrences), ``n_removed``, the ``removed`` spans (code point offsets, end exclusive) and the remaining ``text``.
    Other columns are ignored.

    Null text is treated as empty, and null ids sort last. Rows with the same id and text are treated as one
    document and all receive the same result.
    """
    keyed_docs = docs.select(*document_key(id, text), sanitize_text(text).alias("text"))
    chunks = keyed_docs.mapInArrow(partial(_chunk_batches, rule=rule), _CHUNK_SCHEMA)

    # Each batch has already flagged all but its first chunk per digest. Salt those known duplicates to avoid skew.
    salt = when(col("is_copy"), F.hash(*DOCUMENT_KEY, "start"))
    digest_window = Window.partitionBy("digest", salt).orderBy(*DOCUMENT_KEY, "start")
    seen_earlier = rank().over(digest_window) > 1
    is_repeated = (
        col("is_repeated") | seen_earlier | (cume_dist().over(digest_window) < 1)
    )
    repeated_chunks = chunks.withColumns(
        {"is_copy": col("is_copy") | seen_earlier, "is_repeated": is_repeated}
    ).filter("is_repeated")
    return remove_duplicate_spans(
        partition_by_document_key(docs, id, text),
        repeated_chunks,
        partial(_find_long_runs, min_run=rule.min_run),
        id,
    )


def gear_hashes(codepoints: np.ndarray) -> np.ndarray:
    """Compute the rolling hash at each character, doubling the window size on each pass."""
    hashes = GEAR_TABLE[codepoints.astype(np.uint16)]
    window_size = 1
    while window_size < HASH_WINDOW:
        hashes[window_size:] += hashes[:-window_size] << np.uint16(window_size)
        window_size *= 2
    return hashes


def find_chunk_boundaries(texts: RaggedArray, rule: ChunkingRule) -> np.ndarray:
    """Return chunk offsets for texts given as code points. Each text's boundaries are independent of adjacent texts."""
    hashes = gear_hashes(texts.values)
    radius = rule.radius
    window_min = sliding_minimum(hashes, radius)
    interior = hashes[radius:-radius]
    minima = radius + np.flatnonzero(
        interior <= np.minimum(window_min[: len(interior)], window_min[radius + 1 :])
    )
    row_ids = row_ids_at(texts.offsets, minima)
    minima = minima[
        (minima - texts.offsets[row_ids] >= radius + HASH_WINDOW - 1)
        & (minima + radius < texts.offsets[row_ids + 1])
    ]
    # Text with a short period has a tied minimum in every period, so group several full periods into each chunk.
    periods = np.diff(minima, prepend=-1)
    tie_indices = np.arange(len(minima))
    tie_indices -= np.maximum.accumulate(tie_indices * (periods > radius))
    boundaries = np.union1d(
        minima[tie_indices % (2 * radius // periods + 1) == 0], texts.offsets
    )
    n_parts = -(-np.diff(boundaries) // rule.max_chars)
    starts = np.repeat(boundaries[:-1], n_parts) + rule.max_chars * concat_ranges(
        np.zeros_like(n_parts), n_parts
    )
    return np.append(starts, boundaries[-1])


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], rule: ChunkingRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if blocks := [
            _chunk_block(block, texts, rule)
            for block, texts in iter_text_blocks([batch])
        ]:
            yield from _flag_duplicate_chunks(pa.Table.from_batches(blocks)).to_batches(
                1 << 16
            )


def _chunk_block(
    block: pa.RecordBatch, texts: pa.Array, rule: ChunkingRule
) -> pa.RecordBatch:
    codepoints = code_points(texts)
    boundaries = find_chunk_boundaries(codepoints, rule)
    row_ids = row_ids_at(codepoints.offsets, boundaries[:-1])
    data = codepoints.values.tobytes()
    byte_offsets = (4 * boundaries).tolist()
    digests = np.array(
        [
            xxhash.xxh3_64_intdigest(data[start:end])
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ],
        np.uint64,
    )
    starts, ends = (
        np.stack([boundaries[:-1], boundaries[1:]]) - codepoints.offsets[row_ids]
    ).astype(np.int32)
    keys = {column: block[column].take(row_ids) for column in DOCUMENT_KEY}
    return pa.record_batch(
        {**keys, "start": starts, "end": ends, "digest": digests.view(np.int64)}
    )


def _flag_duplicate_chunks(chunks: pa.Table) -> pa.Table:
    """Flag chunks whose digest occurs earlier (``is_copy``) or anywhere else (``is_repeated``) in this table."""
    digests = chunks["digest"].to_numpy()
    order = np.argsort(digests)
    is_group_start = change_mask(digests[order])
    row_ids = order[~(is_group_start & np.roll(is_group_start, -1))]
    columns = [
        chunks[column].to_numpy()[row_ids]
        for column in ("digest", *DOCUMENT_KEY, "start")
    ]
    order = np.lexsort(columns[::-1])
    row_ids, is_group_start = row_ids[order], change_mask(columns[0][order])
    # Duplicate input rows produce the same occurrence, which must not be flagged as a duplicate of itself.
    occurrence_ids = np.cumsum(change_mask(*(column[order] for column in columns)))
    group_ids = np.cumsum(is_group_start) - 1
    first = occurrence_ids[is_group_start][group_ids]
    last = occurrence_ids[np.roll(is_group_start, -1)][group_ids]

    is_copy, is_repeated = np.zeros((2, len(chunks)), bool)
    is_copy[row_ids], is_repeated[row_ids] = occurrence_ids > first, last > first
    return chunks.append_column("is_copy", [is_copy]).append_column(
        "is_repeated", [is_repeated]
    )


def _find_long_runs(
    text: str, starts: np.ndarray, ends: np.ndarray, min_run: int
) -> list[Span]:
    spans = []
    for start, end in zip(starts.tolist(), ends.tolist()):
        if end - start >= min_run:
            run = text[start:end]
            start += _word_boundary_offset(text[start - 1 : start], run)
            end -= _word_boundary_offset(text[end : end + 1], run[::-1])
            if start < end:
                spans.append((start, end))
    return spans


def _word_boundary_offset(adjacent_char: str, run: str) -> int:
    """Return the prefix length of ``run`` to keep: the rest of ``adjacent_char``'s word, plus whitespace."""
    return (_REST_OF_WORD if adjacent_char.strip() else _WHITE_SPACE).match(run).end()
