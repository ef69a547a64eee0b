"""Tests for every query and the pipeline on tables with nulls, duplicate rows and many extra columns."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fairtally.llm import queries
from tests.llm.corpus import prose, make_df

# Column names that collide with those used by the operators.
CONFLICTING_COLUMNS = (
    "id doc version score spans ids decoded n_tokens hits fingerprint root salt vector rank toxic size source copies"
).split()
TEXT = prose(1, 80)
TABLES = {
    "documents": (
        "doc_id long, text string, n_chars long",
        [
            (1, TEXT, 1),
            (1, TEXT, 1),
            (2, TEXT, None),
            (None, "a@b.c", 5),
            (3, None, None),
            (None, None, None),
        ],
    ),
    "labels": ("doc_id long, toxic int", [(2, 0), (2, 0), (None, 1), (3, None)]),
    "benchmark": (
        "item_id long, text string",
        [(1, "other"), (1, "other"), (None, "else"), (2, None), (3, "")],
    ),
    "pages": (
        "page_id long, url string, html string",
        [(1, None, "<p>x"), (1, None, "<p>x"), (None, None, None)],
    ),
    "embeddings": (
        "vec_id long, embedding array<float>",
        [(0, [1.0]), (0, [1.0]), (1, [2.0]), (None, [1.0]), (2, None)],
    ),
}
EXPECTED_ROW_COUNTS = {
    queries.page_texts: 3,
    queries.toxicity_scores: 6,
    queries.personal_data_spans: 6,
    queries.nearest_embeddings: 1,
    queries.repeated_passages: 6,
    queries.repeated_chunks: 6,
    queries.document_tokens: 6,
    queries.benchmark_overlap: 6,
    queries.near_duplicates: 6,
    queries.source_mix: 6,
    corpus_pipeline.run: 3,
}


@pytest.fixture(scope="module")
def hostile(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("hostile")
    for name, (schema, rows) in TABLES.items():
        df = make_df(spark, rows, schema)
        extra_columns = {
            column: lit("extra")
            for column in CONFLICTING_COLUMNS
            if column not in df.columns
        }
        df.withColumns(extra_columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_query_returns_expected_row_count(spark, hostile, query):
    assert len(query(spark, hostile).collect()) == EXPECTED_ROW_COUNTS[query]
