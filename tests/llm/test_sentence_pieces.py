"""Tests for encoding and decoding, using the sentencepiece library as the reference implementation."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from fairtally.llm.arrays import RaggedArray, lengths_to_offsets
from fairtally.llm.queries import document_tokens
from fairtally.llm.sentence_pieces import (
    DEFAULT_MODEL,
    MAX_ROUND_SYMBOLS,
    decode_ids,
    encode_text,
    load_model,
    tokenize,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    read_sample_rows,
)
from tests.support import index_by_key

MODEL_PATH = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def model():
    return load_model(MODEL_PATH)


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.one_of(st.text(), st.text(" ▁\n-=aeinrst.é水😀0", max_size=80)),
        min_size=1,
        max_size=6,
    )
)
def test_encode_matches_sentencepiece(model, library, texts):
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


@settings(deadline=None, max_examples=300)
@given(
    rows=st.lists(
        st.lists(
            st.one_of(st.integers(0, 3), st.integers(120, 290), st.integers(0, 31_999))
        ),
        min_size=1,
    )
)
def test_decode_matches_sentencepiece(model, library, rows):
    ids = RaggedArray(
        np.array(sum(rows, []), np.int32),
        lengths_to_offsets([len(row) for row in rows]),
    )
    assert model.decode(ids).to_pylist() == [
        library.decode(row) if row else "" for row in rows
    ]


@pytest.mark.parametrize("length", [MAX_ROUND_SYMBOLS - 1, MAX_ROUND_SYMBOLS, 50_001])
def test_long_word_merges_match_sentencepiece(model, library, length):
    letters = "".join(random.Random(length).choices("etaoinsr", k=length))
    texts = [
        "a" * length,
        " " * length + "x",
        "-" * length,
        ("ab" * length)[:length],
        letters,
    ]
    assert model.encode(pa.array(texts)).to_lists().to_pylist() == library.encode(texts)


def test_edge_case_and_long_texts_round_trip(spark, model, library):
    texts = [*EDGE_CASE_TEXTS, prose(1, 400_000)]
    actual = index_by_key(
        tokenize(make_documents_df(spark, texts), model),
        "doc_id",
        "ids",
        "n_tokens",
        "decoded",
    )
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert actual[doc_id] == (ids, len(ids), (text or "").replace("▁", " "))


def test_preserves_duplicate_rows_and_overwrites_conflicting_columns(
    spark, model, library
):
    docs_df = make_df(
        spark,
        [(None, "hi", "old", 7)] * 2,
        "doc_id long, text string, ids string, `a.b` int",
    )
    assert (
        tokenize(docs_df, model).collect()
        == [(None, "hi", library.encode("hi"), 7, 1, "hi")] * 2
    )
    assert tokenize(docs_df.limit(0), model).collect() == []


def test_encode_and_decode_work_as_column_expressions(spark, model):
    encoded_df = make_documents_df(spark, ["Grüße, 水", None]).select(
        "doc_id", encode_text("text", model).alias("ids")
    )
    assert index_by_key(
        encoded_df.withColumn("text", decode_ids("ids", model)), "doc_id", "text"
    ) == {0: "Grüße, 水", 1: ""}
    ids_df = make_df(
        spark, [(0, None), (1, [1, None, 264, 2])], "doc_id long, ids array<int>"
    )
    assert index_by_key(
        ids_df.withColumn("text", decode_ids("ids", model)), "doc_id", "text"
    ) == {0: "", 1: "a"}


def test_decode_rejects_out_of_range_id(model):
    with pytest.raises(ValueError, match="ids must be"):
        model.decode(RaggedArray(np.array([model.size]), np.array([0, 1])))


def test_rejects_model_with_normalization_enabled(tmp_path):
    # Deliberately patch a copy of the model to enable its remove_extra_whitespaces flag.
    with open(MODEL_PATH, "rb") as file:
        (tmp_path / "other.model").write_bytes(
            file.read().replace(b"\x18\x01 \x002\x00", b"\x18\x01 \x012\x00")
        )
    with pytest.raises(ValueError, match="not a plain BPE model"):
        load_model(str(tmp_path / "other.model"))


def test_sample_digests_match_sentencepiece(spark, sample, library):
    def summarize_tokens(text: str) -> tuple:
        ids = library.encode(text)
        hash_inputs = ",".join(map(str, ids)), library.decode(ids)
        return len(ids), *(
            hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs
        )

    expected = {
        row["doc_id"]: summarize_tokens(row["text"])
        for row in read_sample_rows(sample, "documents")
    }
    assert (
        index_by_key(
            document_tokens(spark, sample),
            "doc_id",
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
