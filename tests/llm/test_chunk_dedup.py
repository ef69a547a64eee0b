"""Test content-defined chunking and deduplication against a character-by-character rolling hash reference."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtally.llm.arrays import code_points
from fairtally.llm.chunk_dedup import (
    GEAR_TABLE,
    HASH_WINDOW,
    ChunkingRule,
    find_chunk_boundaries,
    remove_repeated_chunks,
)
from fairtally.llm.queries import repeated_chunks, repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    remove_text_spans,
)
from tests.support import to_multiset, index_by_key, spark_settings


def reference_chunks(
    text: str, rule: ChunkingRule = ChunkingRule()
) -> list[tuple[int, int]]:
    hashes, rolling_hash, radius = [], 0, rule.radius
    for character in text:
        hashes.append(
            rolling_hash := (2 * rolling_hash + int(GEAR_TABLE[ord(character) % 2**16]))
            % 2**16
        )
    boundaries, previous_pos, n_ties = [], -1, 0
    for pos in range(radius + HASH_WINDOW - 1, len(text) - radius):
        if hashes[pos] == min(hashes[pos - radius : pos + radius + 1]):
            period, previous_pos = pos - previous_pos, pos
            n_ties = n_ties + 1 if period <= radius else 0
            boundaries += [pos] * (n_ties % (2 * radius // period + 1) == 0)
    spans = zip([0, *boundaries], [*boundaries, len(text)])
    return [
        (pos, min(pos + rule.max_chars, end))
        for start, end in spans
        for pos in range(start, end, rule.max_chars)
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.one_of(
            st.text(),
            st.builds(prose, st.integers(), st.integers(0, 60)),
            st.just("xy " * 40),
        ),
        min_size=1,
    )
)
def test_batch_boundaries_match_per_text_reference(texts):
    rule = ChunkingRule(radius=5, max_chars=24)
    points = code_points(pa.array(texts))
    expected = [
        offset + start
        for text, offset in zip(texts, points.offsets)
        for start, _ in reference_chunks(text, rule)
    ]
    assert find_chunk_boundaries(points, rule).tolist() == [
        *expected,
        points.offsets[-1],
    ]


def test_insertion_changes_only_adjacent_chunks():
    text = prose(1, 2_000)
    edited_text = f"{text[:5_000]}an insertion{text[5_000:]}"
    before, after = (
        {doc[start:end] for start, end in reference_chunks(doc)}
        for doc in (text, edited_text)
    )
    assert len(before) > 300 and len(before - after) <= 3


def test_removes_only_long_runs_of_duplicate_chunks(spark):
    rng = random.Random(1)
    passages = [prose(n, 10 * n).replace(" ", "") for n in range(1, 12)]
    texts = ["".join(rng.choices(passages, k=2)) + f"{n}" * 9 for n in range(40)]
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        is_duplicate = np.zeros(len(text) + 2, bool)
        for start, end in reference_chunks(text):
            is_duplicate[start + 1 : end + 1] = text[start:end] in seen
            seen.add(text[start:end])
        runs = [
            (start, end)
            for start, end in np.flatnonzero(np.diff(is_duplicate)).reshape(-1, 2)
            if end - start >= 96
        ]
        expected[doc_id] = (runs, remove_text_spans(text, runs))
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        docs_df = make_df(spark, rng.sample(list(enumerate(texts)), len(texts)))
        assert (
            index_by_key(remove_repeated_chunks(docs_df), "doc_id", "removed", "text")
            == expected
        )


def test_removes_injected_duplicates_and_preserves_other_texts(spark):
    texts_with_duplicates = [
        f"{prose(n, n % 40)} {prose(1000 + n % 150, 55)} {prose(n + 500, 30)}"
        for n in range(300)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(-5000, 200_000),
        *(
            f"{prose(n, 40)} All rights reserved. {prose(n + 50, 40)}"
            for n in range(2000, 2040)
        ),
    ]
    results = index_by_key(
        remove_repeated_chunks(
            make_documents_df(spark, texts_with_duplicates + clean_texts)
        ),
        "doc_id",
        "n_repeated",
        "n_removed",
        "text",
    )
    for doc_id, text in enumerate(texts_with_duplicates):
        n_repeated, n_removed, deduped_text = results[doc_id]
        assert (
            n_repeated > 0
            and (n_removed > 0) == (doc_id >= 150)
            and set(deduped_text.split()) <= set(text.split())
        )
    assert [results[300 + i] for i in range(len(clean_texts))] == [
        (0, 0, text or "") for text in clean_texts
    ]


def test_handles_null_and_duplicate_ids_column_collisions_and_empty_input(spark):
    text = prose(1, 60)
    rows = [(None, text), *[(4, text)] * 9, (4, "other"), (6, text)]
    docs_df = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "doc_id long, text string, digest int, removed int",
    )
    assert to_multiset(
        remove_repeated_chunks(docs_df).select("doc_id", "text")
    ) == to_multiset([(None, ""), *rows[1:-1], (6, "")])
    assert remove_repeated_chunks(docs_df.limit(0)).collect() == []


def test_detects_sample_duplicates_found_by_exact_method(spark, sample):
    exact, chunked = (
        index_by_key(query(spark, sample), "doc_id", "n_removed")
        for query in (repeated_passages, repeated_chunks)
    )
    duplicate_doc_ids = [
        doc_id for doc_id, n_removed in exact.items() if n_removed >= 250
    ]
    assert len(duplicate_doc_ids) > 20 and all(
        chunked[doc_id] for doc_id in duplicate_doc_ids
    )
