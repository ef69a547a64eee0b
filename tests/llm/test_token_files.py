"""Tests for flat token files: byte-exact writes and token counts across block boundaries."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.errors import PythonException
from pyspark.sql.functions import lit, reflect

from fairtally.llm.sentence_pieces import encode_text, load_model
from fairtally.llm.token_files import (
    TokenFormat,
    count_exported_tokens,
    count_tokens,
    export_tokens,
    write_token_files,
)
from tests.llm.corpus import make_df, read_sample_rows
from tests.support import to_multiset, spark_settings


def reference_token_counts(
    file_name: str, tokens: list[int], end_id: int
) -> list[tuple]:
    rows, start = [], 0
    for offset, token in enumerate(tokens):
        if token == end_id:
            rows.append((file_name, len(rows), start, offset - start, True))
            start = offset + 1
    return rows + [(file_name, len(rows), start, len(tokens) - start, False)] * (
        start < len(tokens)
    )


def collect_token_counts(
    spark, token_dir: Path | str, format: TokenFormat, **options
) -> list[tuple]:
    rows = count_tokens(spark, str(token_dir), format, **options).collect()
    return [(row.file.rpartition("/")[2], *row[1:]) for row in rows]


@pytest.mark.parametrize(
    ("format", "block_tokens"),
    [(TokenFormat(2), 1), (TokenFormat(2), 7), (TokenFormat(70_000, 4), 64)],
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, format, block_tokens
):
    end_id = format.end_id
    token_dir = tmp_path / "odd name 100%"
    files = {
        "mixed": random.Random(1).choices([end_id, 0, 512, 9], [1, 3, 3, 3], k=300),
        "one_long": [5] * 200 + [end_id],
        "unended": [5] * 14,
        "only_ends": [end_id] * 3,
        "empty": [],
    }
    token_dir.mkdir()
    for name, tokens in files.items():
        np.array(tokens, format.dtype).tofile(token_dir / name)
    expected = [
        row
        for name, tokens in files.items()
        for row in reference_token_counts(name, tokens, end_id)
    ]
    assert to_multiset(
        collect_token_counts(spark, token_dir, format, block_tokens=block_tokens)
    ) == to_multiset(expected)


@pytest.mark.parametrize("format", [TokenFormat(2), TokenFormat(70_000, 4)])
def test_counts_files_on_hadoop_only_filesystem(spark, tmp_path, format):
    tokens = [
        *random.Random(2).choices([format.end_id, 0, 512, 65_535], [1, 5, 5, 5], k=500),
        9,
    ]
    np.array(tokens, format.dtype).tofile(tmp_path / "mixed")
    mount_table = f"tokens{format.width}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mounted", tmp_path.as_uri()
    )
    actual = collect_token_counts(
        spark, f"viewfs://{mount_table}/mounted", format, block_tokens=7
    )
    assert to_multiset(actual) == to_multiset(
        reference_token_counts("mixed", tokens, format.end_id)
    )


@pytest.mark.parametrize(
    "format", [TokenFormat(2), TokenFormat(50_256), TokenFormat(2**31 + 255, 4)]
)
def test_written_files_contain_exact_token_ids(spark, tmp_path, format):
    all_ids = [token_id for token_id in range(2**16) if token_id != format.end_id]
    id_lists = [[10, 13, 0], [], None, [7, None], [7, None], all_ids * 10]
    docs_df = make_df(
        spark, [(ids, "other") for ids in id_lists], "ids array<int>, value string"
    ).coalesce(1)
    write_token_files(docs_df, str(tmp_path / "tokens"), format)
    (part_file,) = (tmp_path / "tokens").glob("part-*")
    expected = [
        token_id
        for ids in id_lists
        for token_id in [*(ids or []), format.end_id]
        if token_id is not None
    ]
    assert np.fromfile(part_file, format.dtype).tolist() == expected
    token_counts = [
        row[3]
        for row in sorted(
            collect_token_counts(
                spark, tmp_path / "tokens", format, block_tokens=100_000
            )
        )
    ]
    assert token_counts == [3, 0, 0, 1, 1, 10 * len(all_ids)]


def test_counts_map_to_documents_regardless_of_row_order_and_max_records_per_file(
    spark, sample, tmp_path
):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    model = load_model()
    token_dir = str(tmp_path / "tokens")
    # This sort key is nondeterministic, so the row order changes on every read.
    random_sort_key = reflect(lit("java.lang.Math"), lit("random"))
    docs_df = (
        spark.read.parquet(f"{sample}/documents.parquet")
        .repartition(3)
        .sortWithinPartitions(random_sort_key)
    )
    with spark_settings(spark, {"spark.sql.files.maxRecordsPerFile": "100"}):
        export_tokens(
            docs_df, token_dir, TokenFormat(model.end_id), encode_text("text", model)
        )
    counts_df = count_exported_tokens(
        spark, token_dir, TokenFormat(model.end_id)
    ).select("doc_id", "n_tokens")
    expected = (
        (doc["doc_id"], len(reference_tokenizer.encode(doc["text"])))
        for doc in read_sample_rows(sample, "documents")
    )
    assert to_multiset(counts_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "format", [TokenFormat(50_256), TokenFormat(int.from_bytes(b"1,", "little"))]
)
def test_export_handles_nulls_duplicates_column_collisions_and_empty_input(
    spark, tmp_path, format
):
    rows = [
        (11, [5, 6]),
        (11, [5, 6]),
        (None, [7]),
        (-(2**63), None),
        (3, []),
        (4, [9] * 200_000),
    ]
    colliding_columns = {
        name: lit("extra")
        for name in ("id", "index", "tokens", "content", "line", "file", "n_tokens")
    }
    docs_df = make_df(spark, rows, "doc_id long, ids array<int>").withColumns(
        colliding_columns
    )
    for name, n_rows in (("all", 6), ("none", 0)):
        export_tokens(docs_df.limit(n_rows), str(tmp_path / name), format)
        counts_df = count_exported_tokens(spark, str(tmp_path / name), format).select(
            "doc_id", "n_tokens"
        )
        assert to_multiset(counts_df) == to_multiset(
            (doc_id, len(ids or [])) for doc_id, ids in rows[:n_rows]
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_token_files(
        make_df(spark, [], "ids array<int>"), str(tmp_path / "tokens"), TokenFormat(2)
    )
    assert collect_token_counts(spark, tmp_path / "tokens", TokenFormat(2)) == []


@pytest.mark.parametrize("id", [2, -1, 2**16])
def test_reserved_or_out_of_range_token_id_raises(spark, tmp_path, id):
    with pytest.raises(PythonException, match="cannot store"):
        write_token_files(
            make_df(spark, [([id],)], "ids array<int>"),
            str(tmp_path / "tokens"),
            TokenFormat(2),
        )


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(Exception, match="ends in the middle of an id"):
        collect_token_counts(spark, tmp_path, TokenFormat(2))
