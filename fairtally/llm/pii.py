"""Detect and redact personally identifiable information (PII).

Fixed rules match the standard formats. A conditional random field over word shapes, trained on a small labelled
dataset, adds what they miss: phone numbers without a country code, emails obfuscated with "at" and "dot", card
numbers with a typo, or any other kind labelled in the dataset. Each line is one sequence. No shuffle is required.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64

from fairtally.llm import crf
from fairtally.llm.arrays import RaggedArray, merge_spans, row_ids_at
from fairtally.llm.frames import apply_blockwise, sanitize_text
from fairtally.llm.pii_rules import KINDS, find_rule_spans
from fairtally.llm.word_shapes import FEATURE_BITS, tokenize

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("by_rule", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class PiiTagger:
    """A trained CRF and the PII kinds that its labels map to, with the rule-based kinds first."""

    model: crf.ChainCrf
    kinds: tuple[str, ...]

    def tag(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """Return the (start, kind index, end) spans predicted by the model alone for each text."""
        tokens = tokenize(texts)
        labels = self.model.decode(
            self.model.emissions(tokens.features()), tokens.line_offsets
        )
        is_continuation = np.append((labels > 0) & (labels % 2 == 0), False)
        first_tokens = np.flatnonzero(labels % 2)
        last_tokens = np.flatnonzero((labels > 0) & ~is_continuation[1:])
        rows = row_ids_at(tokens.text_offsets, tokens.starts[first_tokens])
        starts, ends = (
            np.stack([tokens.starts[first_tokens], tokens.ends[last_tokens]])
            - tokens.text_offsets[rows]
        )
        spans = [[] for _ in range(len(texts))]
        for row, *span in zip(
            rows.tolist(),
            starts.tolist(),
            (labels[first_tokens] // 2).tolist(),
            ends.tolist(),
        ):
            spans[row].append(tuple(span))
        return spans

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int, bool]]]:
        """Return each text's rule-based spans, plus any model spans that they do not fully cover."""
        results = []
        prefilter_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        for text, model_spans, may_match in zip(texts, self.tag(texts), prefilter_mask):
            rule_spans = find_rule_spans(text.as_py()) if may_match else []
            spans = sorted(
                [(*span, True) for span in rule_spans]
                + [
                    (*span, False)
                    for span in _drop_covered_spans(model_spans, rule_spans)
                ]
            )
            results.append(
                [
                    (self.kinds[kind], start, end, by_rule)
                    for start, kind, end, by_rule in spans
                ]
            )
        return results


def _drop_covered_spans(
    spans: list[tuple[int, int, int]], covering_spans: list[tuple[int, int, int]]
) -> list[tuple[int, int, int]]:
    if not spans or not covering_spans:
        return spans
    starts, ends = merge_spans(*np.array(covering_spans).T[::2])
    preceding_indices = (
        np.searchsorted(starts, [start for start, _, _ in spans], "right") - 1
    )
    return [
        span
        for span, index in zip(spans, preceding_indices)
        if index < 0 or ends[index] < span[2]
    ]


def train_tagger(examples: DataFrame, max_rows: int = 10_000) -> PiiTagger:
    """Train a tagger on ``examples`` with ``text`` and ``spans`` (``kind``, ``start``, ``end``) columns.

    Training samples the ``max_rows`` examples with the lowest hashes, without truncating them. Null texts and span
    lists are treated as empty, and incomplete spans are ignored. With no training spans, the model predicts none.
    """
    non_empty = examples.select(sanitize_text("text").alias("text"), "spans").filter(
        col("text") != ""
    )
    sample = non_empty.orderBy(xxhash64("text", "spans")).limit(max_rows).toArrow()
    spans = [
        (row, span["kind"], span["start"], span["end"])
        for row, annotations in enumerate(sample["spans"].to_pylist())
        for span in annotations or ()
        if span and None not in span.values()
    ]
    kinds = (*KINDS, *sorted({kind for _, kind, _, _ in spans} - set(KINDS)))
    tokens = tokenize(sample["text"].combine_chunks().cast(pa.string()))
    labels = np.zeros(len(tokens.starts), np.int64)
    for row, kind, *bounds in spans:
        text_start, text_end = tokens.text_offsets[row : row + 2]
        start_token, end_token = np.searchsorted(
            tokens.starts, np.clip(text_start + bounds, text_start, text_end)
        )
        if start_token < end_token and not labels[start_token:end_token].any():
            labels[start_token:end_token] = 2 * kinds.index(kind) + 2
            labels[start_token] -= 1
    # A span that crosses a line break restarts with a begin label on the next line.
    line_starts = tokens.line_offsets[:-1]
    labels[line_starts] -= (labels[line_starts] > 0) & (labels[line_starts] % 2 == 0)
    labels_by_line = RaggedArray(labels, tokens.line_offsets)
    return PiiTagger(
        crf.train(tokens.features(), labels_by_line, 1 << FEATURE_BITS, len(kinds)),
        kinds,
    )


def pii_spans(text: Column | str, tagger: PiiTagger) -> Column:
    """Return the PII spans in the full text: ``kind``, ``start``, exclusive ``end`` (in code points) and ``by_rule``.

    Spans are sorted by start, then kind, and may overlap. All rule-based spans are included; model spans are dropped
    if the rule-based spans fully cover them. Null and empty texts have no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(tagger.find(texts), pa.list_(_SPAN_TYPE))

    return apply_blockwise(find_spans, _SPANS_SCHEMA, sanitize_text(text))


def detect_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Add or overwrite the ``spans`` column using ``pii_spans``. All rows are preserved, including duplicates."""
    return docs.withColumn("spans", pii_spans(text, tagger))


def redact_pii(docs: DataFrame, tagger: PiiTagger, text: str = "text") -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Null texts stay null. All rows and other columns are preserved.
    """

    def redact(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_redact_text, texts.to_pylist(), tagger.find(texts)), pa.string()
        )

    return docs.withColumn(
        text,
        when(
            col(text).isNotNull(),
            apply_blockwise(redact, "string", sanitize_text(text)),
        ),
    )


def _redact_text(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
