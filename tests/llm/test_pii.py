"""Tests for PII rules, the CRF tagger and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import itertools
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtally.llm.crf import ChainCrf
from fairtally.llm.pii import detect_pii, redact_pii, train_tagger
from fairtally.llm.pii_examples import generate_labelled_examples
from fairtally.llm.pii_rules import KINDS, find_rule_spans
from fairtally.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    read_sample_rows,
    words,
)
from tests.llm.sentences import ANNOTATED_SENTENCES
from tests.support import to_multiset, index_by_key

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
CHAIN_OFFSETS = np.array([0, 3, 4, 8, 10])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_labelled_examples(spark))


def reference_spans(text: str) -> list[tuple[int, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", value)))

    def is_luhn_valid(value: str) -> bool:
        weighted = (
            2 * d - 9 * (d > 4) if i % 2 else d
            for i, d in enumerate(extract_digits(value)[::-1])
        )
        return sum(weighted) % 10 == 0

    validators = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": bool,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda value: max(
            map(int, value.split("."))
        )
        <= 255,
        r"[0-9]([\x20-]?[0-9])+": lambda value: 14 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(value),
        r"\+[0-9][\x20().0-9-]+[0-9]": lambda value: 10
        <= len(extract_digits(value))
        <= 15,
    }
    return sorted(
        (match.start(), kind, match.end())
        for kind, (pattern, is_valid) in enumerate(validators.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def path_scores(model: ChainCrf, emissions: np.ndarray) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + model.transitions[(0, *path[:-1]), path].sum()
        for path in itertools.product(range(3), repeat=len(emissions))
    }


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+- (é٣0",
                "a@b.c",
                "1.",
                "255.",
                "256",
                "0000",
                "4111111111111111",
                "+4930123456",
            ]
        )
    )
)
def test_rules_match_reference_regexes(parts):
    assert find_rule_spans("".join(parts)) == reference_spans("".join(parts))


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "a@", "+1 ", "a@b"])
def test_rules_take_linear_time(unit):
    start_time = time.process_time()
    find_rule_spans(f"@ {unit * 300_000}.1.1.1")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_best_path_for_each_chain(seed):
    scores = np.random.default_rng(seed).normal(size=(13, 3))
    model = ChainCrf(np.empty(0), scores[:3])
    emissions = scores[3:]
    chain_scores = [
        path_scores(model, chain) for chain in np.split(emissions, CHAIN_OFFSETS[1:-1])
    ]
    assert model.decode(emissions, CHAIN_OFFSETS).tolist() == [
        label for by_path in chain_scores for label in max(by_path, key=by_path.get)
    ]


@pytest.mark.parametrize("outside_bias", [0, 1, 4])
def test_splitting_long_chain_preserves_labels(outside_bias):
    scores = np.random.default_rng(outside_bias).normal(size=(20_003, 3))
    transitions = 2 * scores[:3]
    emissions = scores[3:] + [outside_bias, 0, 0]
    best_scores = transitions[0] + emissions[0]
    backpointers = []
    for emission in emissions[1:]:
        backpointers.append((best_scores[:, None] + transitions).argmax(axis=0))
        best_scores = (best_scores[:, None] + transitions).max(axis=0) + emission
    reversed_path = itertools.accumulate(
        reversed(backpointers),
        lambda label, pointers: pointers[label],
        initial=best_scores.argmax(),
    )
    assert (
        ChainCrf(np.empty(0), transitions)
        .decode(emissions, np.array([0, 20_000]))
        .tolist()
        == list(reversed_path)[::-1]
    )


def test_gradients_match_finite_differences():
    scores = np.random.default_rng(0).normal(size=(13, 3))
    labels = np.array([0, 1, 2, 1, 0, 0, 1, 2, 2, 0])

    def loss(scores: np.ndarray) -> float:
        chain_scores = [
            path_scores(ChainCrf(np.empty(0), scores[:3]), chain)
            for chain in np.split(scores[3:], CHAIN_OFFSETS[1:-1])
        ]
        true_paths = map(tuple, np.split(labels, CHAIN_OFFSETS[1:-1]))
        return sum(
            np.logaddexp.reduce(list(by_path.values())) - by_path[true_path]
            for by_path, true_path in zip(chain_scores, true_paths)
        )

    numeric_grads = [
        (loss(scores + 1e-6 * direction.reshape(13, 3)) - loss(scores)) / 1e-6
        for direction in np.eye(39)
    ]
    emission_grads, transition_grads = ChainCrf(np.empty(0), scores[:3]).gradients(
        scores[3:], labels, CHAIN_OFFSETS
    )
    assert np.vstack([transition_grads, emission_grads]).ravel() == pytest.approx(
        numeric_grads, abs=1e-4
    )


def test_exact_span_precision_and_recall_on_held_out_examples(spark, tagger):
    examples = generate_labelled_examples(spark, 3_000, first_seed=10**6).collect()
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    tagged = tagger.tag(pa.array([example.text for example in examples]))
    predicted = {
        (row, tagger.kinds[kind], start, end)
        for row, spans in enumerate(tagged)
        for start, kind, end in spans
    }
    assert len(predicted & expected) > 0.96 * max(len(expected), len(predicted))


def test_tagger_catches_pii_missed_by_rules_without_false_positives(spark, tagger):
    expected_by_text = {
        "😀 Try ann.lee@mail.example.com, or bob [at] example [dot] org today.": "😀 Try <EMAIL>, or <EMAIL> today.",
        "Ring +1 (212) 555-0147 or (646) 555-0199 now": "Ring <PHONE> or <PHONE> now",
        "Paid 4111 1111 1111 1111\nand 4111111111111112 from 192.0.2.17.": "Paid <CARD>\nand <CARD> from <IP>.",
        "Call 555 123 4567": "Call <PHONE>",
        "Ring 13812345678": "Ring <PHONE>",
    }
    non_pii_texts = [
        *EDGE_CASE_TEXTS,
        "On 2019-12-22 at 10:30, version 4.0 cost $1,299.00.",
        prose(1, 300_000),
    ]
    non_pii_texts += [
        "We looked at the dot plot.",
        "A@B",
        "react@latest",
        "Years 2016 2017 2018 2019",
    ]
    non_pii_texts += [
        "The task id is 1800000000004217.",
        "Task 1800000000004217 failed",
        "Chrome 120.0.6099.109",
    ]
    expected_by_text |= {text: text for text in non_pii_texts}
    redacted_df = redact_pii(make_documents_df(spark, expected_by_text), tagger)
    assert index_by_key(redacted_df, "doc_id", "text") == dict(
        enumerate(expected_by_text.values())
    )


def test_precision_and_recall_on_hand_written_sentences(tagger):
    annotation_pattern = re.compile(r"\{(\w+)\|(.*?)\}")
    texts = [
        annotation_pattern.sub(r"\2", sentence) for sentence in ANNOTATED_SENTENCES
    ]
    expected = {
        (row, *span)
        for row, sentence in enumerate(ANNOTATED_SENTENCES)
        for span in annotation_pattern.findall(sentence)
    }
    indexed_spans = enumerate(tagger.find(pa.array(texts)))
    predicted = {
        (row, kind, texts[row][start:end])
        for row, spans in indexed_spans
        for kind, start, end, _ in spans
    }
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected)), (
        predicted - expected,
        expected - predicted,
    )


def test_training_uses_spans_at_end_of_long_text(spark):
    text = "\n".join(prose(line, 20) for line in range(100))
    spans = []
    for line in range(30):
        text += f"\n{prose(line, 3)} "
        spans.append(("plate", len(text), len(text) + 8))
        text += f"AB-{70_000 + line} {prose(-line, 2)}"
    tagger = train_tagger(make_df(spark, [(text, spans)], EXAMPLES_SCHEMA))
    assert spans[0][1] > 10_000 and tagger.find(
        pa.array(["the van XY-12345 left"])
    ) == [[("plate", 8, 16, False)]]


def test_tagger_learns_custom_entity_type(spark):
    def make_example(seed: int) -> tuple:
        prefix = f"{prose(seed, 4)} {words(seed, 1)[0].title()} said Dr. "
        name = prose(seed + 1, 2).replace("水", "x").title()
        suffix = prose(seed + 2, random.Random(seed).randrange(3))
        return f"{prefix}{name} {suffix}", [("name", len(prefix), len(prefix + name))]

    malformed_rows = [
        (None, None),
        ("x", [None, (None, 0, 1)]),
        ("y\nz", [("name", 0, 99)]),
    ]
    tagger = train_tagger(
        make_df(
            spark, [*map(make_example, range(300)), *malformed_rows], EXAMPLES_SCHEMA
        )
    )
    assert tagger.find(pa.array(["so Paris told Dr. Jane Roe this"])) == [
        [("name", 18, 26, False)]
    ]


def test_falls_back_to_rules_without_training_examples(spark):
    tagger = train_tagger(make_df(spark, [], EXAMPLES_SCHEMA))
    assert tagger.find(pa.array(["a@b.c (646) 555-0199"])) == [[("email", 0, 5, True)]]


def test_handles_duplicates_column_collisions_and_empty_input(spark, tagger):
    docs_df = make_df(
        spark,
        [(None, "a@b.c", 1), (None, "a@b.c", 1), (1, None, 1)],
        "doc_id long, text string, spans int",
    )
    assert [row.spans for row in detect_pii(docs_df, tagger).collect()] == [
        [("email", 0, 5, True)]
    ] * 2 + [[]]
    assert to_multiset(redact_pii(docs_df, tagger)) == to_multiset(
        [(None, "<EMAIL>", 1), (None, "<EMAIL>", 1), (1, None, 1)]
    )
    assert detect_pii(docs_df.limit(0), tagger).collect() == []


def test_sample_keeps_all_rule_spans_and_adds_none_in_plain_prose(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in personal_data_spans(spark, sample).collect()
    }
    for doc in read_sample_rows(sample, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(doc["text"])
        serialized_spans = [
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert row[1:5] == tuple(
            sum(span[1] == kind for span in spans) for kind in range(4)
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for added_span in set(filter(None, row.spans.split(","))) - set(
            serialized_spans
        ):
            assert re.search(
                "[0-9]{4}", doc["text"][slice(*map(int, added_span.split(":")[1:]))]
            )
    assert sum(row.n_added for row in rows_by_id.values()) > 0
