"""Pipeline tests on a corpus seeded with one case per stage. Toxic terms and addresses are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from fairtally.llm.sentence_pieces import decode_ids, load_model
from fairtally.sources.store import Store
from tests.llm.corpus import prose, make_df
from tests.support import index_by_key, values

# The last three columns deliberately collide with column names used by the operators.
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, n_chars long, score string, fingerprint string, contaminated string"
BENCHMARK_QUESTION = prose(-1000, 40)
CLEAN_DOCS = {doc_id: prose(doc_id, 80) for doc_id in range(100)} | {
    100: prose(100, 30_000),
    101: None,
}
TOXIC_DOCS = {
    doc_id: f"{prose(doc_id, 40)} grobnax {prose(-doc_id - 2000, 40)} grobnax"
    for doc_id in range(200, 230)
}
DUPLICATE_DOCS = {
    300: CLEAN_DOCS[1],
    301: CLEAN_DOCS[100].replace(" ", "\n") + " postscript",
    302: "",
}
CONTAMINATED_DOCS = {400: f"{prose(400, 60)} {BENCHMARK_QUESTION}"}
PII_DOCS = {500: f"{prose(500, 30)} ann@example.org {prose(501, 30)}"}


def write_corpus(spark, data_dir: str, texts: list[tuple]) -> str:
    tables = {
        "documents": make_df(
            spark,
            [
                (doc_id, text, None, text and len(text) or None, "a", "b", "c")
                for doc_id, text in texts
            ],
            DOCUMENTS_SCHEMA,
        ),
        "labels": make_df(
            spark,
            [
                (doc_id, int(doc_id in TOXIC_DOCS))
                for doc_id, _ in texts
                if doc_id < 300
            ],
            "doc_id long, toxic int",
        ),
        "benchmark": make_df(
            spark, [(1, BENCHMARK_QUESTION)] * bool(texts), "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dir


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [
        *(
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS
        ).items(),
        (2, CLEAN_DOCS[2]),
    ]
    corpus_pipeline.run(spark, write_corpus(spark, data_dir, texts), f"{data_dir}/out")
    return [
        spark.read.parquet(Store(spark, f"{data_dir}/out").locate(name))
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_filter_drops_only_targeted_documents(outputs):
    assert values(outputs[0], "doc_id") == sorted(
        [2, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS, *PII_DOCS]
    )
    assert values(outputs[1], "doc_id") == [*CLEAN_DOCS, *CONTAMINATED_DOCS, *PII_DOCS]
    assert values(outputs[2], "doc_id") == [*CLEAN_DOCS, *PII_DOCS]


def test_stages_before_tokenization_preserve_schema(spark, outputs):
    for output_df in outputs[:-1]:
        assert output_df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
        assert output_df.select(
            "score", "fingerprint", "contaminated"
        ).distinct().collect() == [("a", "b", "c")]


def test_tokens_decode_to_redacted_text(outputs):
    expected_texts = CLEAN_DOCS | {
        500: PII_DOCS[500].replace("ann@example.org", "<EMAIL>")
    }
    actual = index_by_key(
        outputs[-1].withColumn("back", decode_ids("ids", load_model())),
        "doc_id",
        "text",
        "n_chars",
        "back",
        "round_trips",
    )
    assert actual == {
        doc_id: (text, text and len(text), text or "", True)
        for doc_id, text in expected_texts.items()
    }


def test_redaction_and_tokenization_preserve_conflicting_input_columns(spark):
    extra_columns = {
        name: lit(name)
        for name in ("decoded", "IDS", "piece_ids", "n_tokens", "round_trips", "spans")
    }
    docs_df = make_df(spark, [(1, "to ann@example.org")]).withColumns(extra_columns)
    redacted_df = corpus_pipeline.redacted(spark, docs_df, "unused")
    (row,) = corpus_pipeline.tokenized(spark, redacted_df, "unused").collect()
    assert redacted_df.columns == docs_df.columns and row[:-3] == (
        1,
        "to <EMAIL>",
        *extra_columns,
    )
    assert len(row.piece_piece_ids) == row.piece_n_tokens > 0 and row.piece_round_trips


def test_resumes_after_failure_and_recomputes_when_input_changes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_corpus(spark, str(tmp_path), [(1, "one"), (2, "two")])
    output_dir = str(tmp_path / "out")
    calls = []

    def make_stage(name: str, condition: str) -> tuple:
        def apply(spark, docs_df, sf_dir):
            calls.append(name)
            return docs_df.filter(condition)

        return name, apply

    stages = [
        make_stage("a", "doc_id > 1"),
        make_stage("b", "raise_error('stop') IS NULL"),
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    stages[1] = make_stage("b", "true")
    for _ in range(2):
        assert values(corpus_pipeline.run(spark, data_dir, output_dir), "doc_id") == [
            2
        ] and calls == ["a", "b", "b"]

    make_df(spark, [(3, "three", *[None] * 5)], DOCUMENTS_SCHEMA).write.mode(
        "append"
    ).parquet(f"{data_dir}/documents.parquet")
    assert values(corpus_pipeline.run(spark, data_dir, output_dir), "doc_id") == [
        2,
        3,
    ] and calls[3:] == ["a", "b"]


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, str(tmp_path), [])).collect()
        == []
    )
