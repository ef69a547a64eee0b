"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import itertools
import random
import re
from collections import Counter

import pytest

from fairtally.llm.queries import repeated_passages
from fairtally.llm.suffix_dedup import RepeatRule, remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    read_sample_rows,
    remove_text_spans,
)
from tests.support import to_multiset, index_by_key, spark_settings

RESULT_COLUMNS = ("doc_id", "n_repeated", "n_removed", "removed", "text")


def reference_dedup(texts: list[str | None], window_size: int) -> dict[int, tuple]:
    matches = [list(re.finditer(r"[^ \t-\r]+", text or "")) for text in texts]
    tokenized = [[word[0] for word in words] for words in matches]
    windows = [
        [
            " ".join(words[offset : offset + window_size])
            for offset in range(len(words) - window_size + 1)
        ]
        for words in tokenized
    ]
    window_counts = Counter(itertools.chain(*windows))
    seen = set()
    results = {}

    def to_char_spans(
        words: list[re.Match], indices: set[int]
    ) -> list[tuple[int, int]]:
        starts = [words[i].start() for i in sorted(indices) if i - 1 not in indices]
        return list(
            zip(
                starts,
                (words[i].end() for i in sorted(indices) if i + 1 not in indices),
            )
        )

    for doc_index, text in enumerate(texts):
        repeated, removed = set(), set()
        for offset, window in enumerate(windows[doc_index]):
            repeated.update(
                range(offset, offset + window_size) if window_counts[window] > 1 else ()
            )
            removed.update(
                range(offset, offset + window_size) if window in seen else ()
            )
            seen.add(window)
        char_counts = [
            sum(
                end - start for start, end in to_char_spans(matches[doc_index], indices)
            )
            for indices in (repeated, removed)
        ]
        results[doc_index] = (
            *char_counts,
            to_char_spans(matches[doc_index], removed),
            remove_text_spans(text or "", to_char_spans(matches[doc_index], removed)),
        )
    return results


def test_removes_repeated_passages_of_at_least_fifty_words(spark):
    short, long = prose(1, 49), prose(2, 50)
    texts = [
        *EDGE_CASE_TEXTS,
        f"one {short} two {long} three",
        f"four {short} five",
        f"😀 {long.replace(' ', ' \n')} six",
        f"{prose(3, 150_000)} {long}",
        "echo " * 300,
    ]
    actual = index_by_key(
        remove_repeated_passages(make_documents_df(spark, texts)), *RESULT_COLUMNS
    )
    assert actual == reference_dedup(texts, 50)
    assert [actual[len(EDGE_CASE_TEXTS) + i][3] for i in (0, 1, 2, 4)] == [
        *texts[-5:-3],
        "😀  six",
        "echo  ",
    ]


@pytest.mark.parametrize(
    ("rule", "batch_size"),
    [(RepeatRule(12, 3), 10_000), (RepeatRule(12, 5), 7), (RepeatRule(9, 9), 50)],
)
def test_overlapping_repeats_match_reference_for_any_batch_size(
    spark, rule, batch_size
):
    rng = random.Random(batch_size)
    texts = [
        " ".join(rng.choices(["a", "ab", "a\x01"], [5, 5, 1], k=rng.randrange(60)))
        for _ in range(120)
    ]
    with spark_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size)}
    ):
        actual = index_by_key(
            remove_repeated_passages(make_documents_df(spark, texts), rule),
            *RESULT_COLUMNS,
        )
    assert actual == reference_dedup(texts, rule.min_words)
    assert 20 < sum(bool(result[1]) for result in actual.values()) < 120


@pytest.mark.parametrize(
    ("rule", "batch_size"), [(RepeatRule(), 40), (RepeatRule(part_suffixes=25), 10_000)]
)
def test_keeps_one_copy_of_passage_shared_by_all_documents(spark, rule, batch_size):
    texts = [
        f"{prose(n, n % 30)} x{n} {prose(-1, 60)} y{n} {prose(n + 999, n % 20)}"
        for n in range(2, 302)
    ]
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_size),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, settings):
        assert index_by_key(
            remove_repeated_passages(make_documents_df(spark, texts), rule),
            *RESULT_COLUMNS,
        ) == reference_dedup(texts, 50)


def test_handles_null_ids_duplicate_ids_column_collisions_and_empty_input(spark):
    text = prose(1, 60)
    rows = [(None, text), (4, text), (4, text), (4, "other"), (6, text)]
    docs_df = make_df(
        spark,
        [(*row, 0, 0) for row in rows],
        "doc_id long, text string, doc int, removed int",
    )
    assert to_multiset(
        remove_repeated_passages(docs_df).select("doc_id", "text")
    ) == to_multiset([(None, ""), *rows[1:4], (6, "")])
    assert remove_repeated_passages(docs_df.limit(0)).collect() == []


def test_sample_matches_brute_force(spark, sample):
    docs = sorted(read_sample_rows(sample, "documents"), key=lambda row: row["doc_id"])
    expected = reference_dedup([row["text"] for row in docs], 50)
    actual = index_by_key(repeated_passages(spark, sample), *RESULT_COLUMNS)
    assert actual == {
        docs[doc_index]["doc_id"]: row for doc_index, row in expected.items()
    }
