"""Detect documents that overlap with a benchmark, to keep evaluation data out of the training set.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. Each
n-gram of ``window`` words in a benchmark item is a pattern, and a shorter item is a single pattern. The patterns are
sent to the executors and matched with the Wu-Manber algorithm, so the search does not shuffle the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    flatten,
    floor,
    lit,
    octet_length,
    sha2,
    size,
    struct,
)

from fairtally.llm.arrays import (
    RaggedArray,
    merge_spans,
    lengths_to_offsets,
    row_ids_at,
    concat_ranges,
)
from fairtally.llm.frames import (
    apply_blockwise,
    sanitize_text,
    spare_name,
    struct_array,
    with_struct_fields,
)
from fairtally.llm.words import build_translation_table, split_words
from fairtally.llm.wu_manber import PatternSet
from fairtally.operators.joins import join_summary, stacked
from fairtally.operators.ranking import with_running_total
from fairtally.workspace import materialize

_ALPHABET = build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]", lower_case=True)
_MATCH_SCHEMA = "n_words long, hits array<int>, item_ids array<string>"


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if matching ``window``-word n-grams cover at least ``1 / one_in`` of its words.

    ``shard_bytes`` limits how much benchmark text is indexed and sent to the executors at once. A larger
    benchmark requires one corpus scan per shard; sharding does not affect the result.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = 16 << 20


class _BenchmarkIndex:
    """An inverted index from each distinct n-gram to the benchmark items that contain it."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = split_words(items["text"].combine_chunks().cast(pa.string()), _ALPHABET)
        widths = np.minimum(words.counts, window)
        ngram_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        item_indices = np.repeat(np.arange(len(widths)), ngram_counts)
        starts = concat_ranges(words.offsets[:-1], ngram_counts)
        widths = widths[item_indices]
        pattern_ids = (
            pa.array(words.phrases(starts, starts + widths), pa.large_binary())
            .dictionary_encode()
            .indices
        )
        _, first_seen, pattern_counts = np.unique(
            pattern_ids, return_index=True, return_counts=True
        )

        self._ids = items["item_id"].combine_chunks()
        self._items = RaggedArray(
            item_indices[np.argsort(pattern_ids)], lengths_to_offsets(pattern_counts)
        )
        self._widths = widths[first_seen]
        self._patterns = PatternSet(
            words,
            words.gaps[starts[first_seen]],
            words.gaps[(starts + widths)[first_seen]] + 1,
        )

    def match(self, texts: pa.Array) -> pa.Array:
        """Return the word count, matched word positions and matching benchmark item ids for each text."""
        words = split_words(texts, _ALPHABET)
        byte_offsets, pattern_ids = self._patterns.search(words)
        starts = np.searchsorted(words.gaps, byte_offsets)
        ends = starts + self._widths[pattern_ids]
        row_ids = row_ids_at(words.offsets, starts)
        within_text = ends <= words.offsets[row_ids + 1]

        starts, ends = merge_spans(starts[within_text], ends[within_text])
        hits = concat_ranges(starts, ends - starts)
        word_positions = (hits - words.offsets[row_ids_at(words.offsets, hits)]).astype(
            np.int32
        )

        row_ids, pattern_ids = _distinct_pairs(
            row_ids[within_text], pattern_ids[within_text]
        )
        item_indices = self._items.take(pattern_ids)
        row_ids, item_indices = _distinct_pairs(
            np.repeat(row_ids, item_indices.lengths), item_indices.values
        )
        item_offsets = pa.array(
            np.searchsorted(row_ids, np.arange(len(texts) + 1)), pa.int32()
        )
        return struct_array(
            n_words=pa.array(words.counts),
            hits=RaggedArray(
                word_positions, np.searchsorted(hits, words.offsets)
            ).to_lists(),
            item_ids=pa.ListArray.from_arrays(
                item_offsets, self._ids.take(item_indices)
            ),
        )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique(left << 32 | right), 1 << 32)


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, which must have ``item_id`` and ``text``.

    ``n_words`` is the document's word count, ``n_hit`` is the number of words covered by a matching n-gram, and
    ``hits`` holds their zero-based positions. ``item_ids`` lists the distinct matching item ids as sorted strings,
    and ``contaminated`` is the result of applying ``rule``. Existing columns with these names are replaced.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. An item with a null
    id still matches but is omitted from ``item_ids``. All document rows are preserved, including duplicates.
    """
    stats_col = spare_name("verdict")
    return with_struct_fields(
        _with_contamination_stats(docs, benchmark, rule, text, stats_col),
        col(stats_col),
    ).drop(stats_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    text: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_contamination`` does not flag, with their columns unchanged."""
    stats_col = spare_name("verdict")
    return (
        _with_contamination_stats(docs, benchmark, rule, text, stats_col)
        .filter(~col(stats_col)["contaminated"])
        .drop(stats_col)
    )


def _with_contamination_stats(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    text: str,
    stats_col: str,
) -> DataFrame:
    match_exprs = (
        apply_blockwise(
            _BenchmarkIndex(shard, rule.window).match,
            _MATCH_SCHEMA,
            sanitize_text(text),
        )
        for shard in _shard_benchmark(benchmark, rule.shard_bytes)
    )
    docs = docs.withColumn(stats_col, next(match_exprs))
    first_result = col(stats_col)
    hits = first_result["hits"]
    item_ids = first_result["item_ids"]

    # For the remaining shards, materialize only the matches, keyed by text hash, and add them back in a single join.
    hash_col = spare_name("digest")
    matches_col = spare_name("more")
    hashed_df = docs.withColumn(hash_col, sha2(sanitize_text(text), 256))
    match_dfs = [
        materialize(
            hashed_df.select(hash_col, expr.alias(matches_col))
            .select(hash_col, f"{matches_col}.*")
            .filter(size("hits") > 0)
        )
        for expr in match_exprs
    ]
    if match_dfs:
        merged = struct(
            *(
                flatten(collect_set(field)).alias(field)
                for field in ("hits", "item_ids")
            )
        )
        docs = join_summary(
            hashed_df,
            stacked(match_dfs).groupBy(hash_col).agg(merged.alias(matches_col)),
            [hash_col],
        )
        hits = array_sort(coalesce(array_union(hits, col(matches_col)["hits"]), hits))
        item_ids = coalesce(concat(item_ids, col(matches_col)["item_ids"]), item_ids)

    n_hit = size(hits).cast("long")
    stats = struct(
        first_result["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        hits.alias("hits"),
        array_sort(array_distinct(array_compact(item_ids))).alias("item_ids"),
        ((n_hit > 0) & (rule.one_in * n_hit >= first_result["n_words"])).alias(
            "contaminated"
        ),
    )
    return docs.withColumn(stats_col, stats).drop(hash_col, matches_col)


def _shard_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the benchmark items as one or more Arrow tables, each no larger than ``shard_bytes`` plus one item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    items = items.filter(col("text") != "").withColumn(
        "size", octet_length(concat_ws(" ", "item_id", "text"))
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items.toArrow()
        return
    items = items.distinct().withColumn("all", lit(0))
    items = materialize(
        with_running_total(items, ["all"], ["item_id", "text"], "size", "end")
    )
    for shard_id in range(-(-total_bytes // shard_bytes)):
        yield items.filter(floor((col("end") - 1) / shard_bytes) == shard_id).toArrow()
