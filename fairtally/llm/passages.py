"""Final step shared by both passage deduplicators: group matches by document and remove later occurrences."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from fairtally.llm.arrays import merge_spans
from fairtally.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    sanitize_text,
    iter_text_blocks,
)

Span = tuple[int, int]
SpanLocator = Callable[[str, np.ndarray, np.ndarray], list[Span]]

_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT_SCHEMA = "id long, n_repeated long, n_removed long, removed array<struct<start: int, end: int>>, text string"


def partition_by_document_key(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Select ``DOCUMENT_KEY``, ``id`` and the sanitized, non-null ``text``, repartitioned by the key.

    All consumers in the same query plan reuse this exchange, so the texts are shuffled only once.
    """
    columns = [
        *document_key(id, text),
        col(id).cast("long").alias("id"),
        sanitize_text(text).alias("text"),
    ]
    return docs.select(*columns).repartition(*DOCUMENT_KEY)


def remove_duplicate_spans(
    texts: DataFrame, matches: DataFrame, locate_spans: SpanLocator, id: str
) -> DataFrame:
    """Remove duplicate spans from the output of ``partition_by_document_key``, returning one row per input row.

    Each row of ``matches`` has ``DOCUMENT_KEY``, ``start`` and ``end`` offsets in the deduplicator's own unit, and
    ``is_copy``, which is false for a first occurrence. ``locate_spans`` converts a text and its merged matches into
    code point spans.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, block_texts in iter_text_blocks(batches):
            results = [
                _deduplicate_text(text, doc_matches.values, locate_spans)
                for text, doc_matches in zip(block_texts.to_pylist(), block["marks"])
            ]
            columns = map(
                pa.array,
                zip(*results),
                [pa.int64(), pa.int64(), _SPANS_TYPE, block["text"].type],
            )
            yield pa.record_batch(
                [block["id"], *columns],
                ["id", "n_repeated", "n_removed", "removed", "text"],
            )

    matches_by_doc = matches.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "end", "is_copy")).alias("marks")
    )
    return (
        texts.join(matches_by_doc, DOCUMENT_KEY, "left")
        .mapInArrow(deduplicate_batches, _RESULT_SCHEMA)
        .withColumnRenamed("id", id)
    )


def _deduplicate_text(
    text: str, matches: pa.StructArray | None, locate_spans: SpanLocator
) -> tuple[int, int, list[Span], str]:
    if matches is None:
        return 0, 0, [], text
    starts, ends, is_copy = (
        column.to_numpy(zero_copy_only=False) for column in matches.flatten()
    )
    repeated_spans = locate_spans(text, *merge_spans(starts, ends))
    removed_spans = (
        repeated_spans
        if is_copy.all()
        else locate_spans(text, *merge_spans(starts[is_copy], ends[is_copy]))
    )
    boundaries = [0, *(offset for span in removed_spans for offset in span), len(text)]
    deduplicated = "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return (
        sum(end - start for start, end in repeated_spans),
        len(text) - len(deduplicated),
        removed_spans,
        deduplicated,
    )
