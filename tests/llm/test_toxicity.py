"""Tests for the toxicity model, evaluated on held-out rows. The insults are made up for these tests."""

import math
import random
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from fairtally.llm.arrays import GOLDEN_RATIO_64
from fairtally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from fairtally.llm.queries import toxicity_scores
from fairtally.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    make_df,
    read_sample_rows,
    words,
)
from tests.support import to_multiset, index_by_key

INSULTS = ["grobnax", "Snivelwyrm", "quatchy"]
LABELS_SCHEMA = "doc_id long, toxic int"


def post(seed: int) -> str:
    rng = random.Random(seed)
    tokens = words(seed, rng.randrange(5, 300)) + rng.choices(
        INSULTS, k=3 * (seed % 5 == 0)
    )
    return " ".join(rng.sample(tokens, len(tokens)))


@pytest.fixture(scope="module")
def posts(spark):
    edge_case_labels = [(1, 0), (None, 1), (2, None), (3, 7), (9_999, 1)]
    labels_df = make_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(400)] + edge_case_labels,
        LABELS_SCHEMA,
    )
    return make_documents_df(spark, map(post, range(600))), labels_df


@pytest.fixture(scope="module")
def model(posts):
    return train_toxicity(*posts)


def test_solver_converges_to_optimum():
    rng = np.random.default_rng(0)
    dense = rng.poisson(0.5, (300, 20)).astype(float)
    labels = rng.random(300) < sigmoid(dense[:, 0] - dense[:, 1])
    weights = fit_logistic(
        SparseMatrix(*dense.nonzero(), dense[dense.nonzero()], dense.shape),
        labels,
        np.full(20, 5.0),
        0.5,
    )
    gradient = dense.T @ (sigmoid(dense @ weights) - labels) + 0.5 * weights
    assert gradient[weights != 0] == pytest.approx(
        -5 * np.sign(weights[weights != 0]), abs=1e-2
    )
    assert (weights == 0).any() and (abs(gradient[weights == 0]) <= 5).all()


def reference_ngrams(text: str | None) -> Counter:
    padded = re.sub(
        r"[\x00-\x20]", " ", f" {''.join(char.lower()[0] for char in text or '')} "
    )
    ngrams = (
        padded[start : start + size]
        for size in range(3, 7)
        for start in range(len(padded) - size + 1)
    )
    return Counter(ngram for ngram in ngrams if " " not in ngram[1:-1])


def plain_hash(ngram: str) -> int:
    return (
        reduce(
            lambda acc, char: (acc + ord(char)) * int(GOLDEN_RATIO_64) % 2**64, ngram, 0
        )
        >> 20
        << 20
    )


def reference_ratios(
    labels_by_text: dict[str, int], config: TrainingConfig
) -> dict[str, float]:
    clean, toxic = (
        Counter(
            g
            for t in labels_by_text
            if labels_by_text[t] == label
            for g in reference_ngrams(t)
        )
        for label in (0, 1)
    )
    n_clean = clean.total()
    n_toxic = toxic.total()
    ratios = {}
    prior = config.prior_uses / (n_clean + n_toxic)
    for ngram in clean | toxic:
        abs_log_ratio = abs(
            math.log((toxic[ngram] + 1) / n_toxic * n_clean / (clean[ngram] + 1))
        )
        std_error = math.sqrt(1 / (toxic[ngram] + 1) + 1 / (clean[ngram] + 1))
        if abs_log_ratio >= max(config.min_ratio, config.min_z * std_error):
            ratios[ngram] = math.log(
                (toxic[ngram] / n_toxic + prior) / (clean[ngram] / n_clean + prior)
            )
    return ratios


def test_counts_ratios_and_scores_match_reference(spark, monkeypatch):
    labels_by_text = {post(n): int(n % 5 == 0) for n in range(60)} | {
        text: n % 2 for n, text in enumerate(EDGE_CASE_TEXTS[1:])
    }
    config = TrainingConfig(min_ratio=1, min_z=1)
    solver_inputs = []

    def recording_solver(features, *args):
        solver_inputs.append(features)
        return fit_logistic(features, *args)

    monkeypatch.setattr("fairtally.llm.toxicity.fit_logistic", recording_solver)
    labels_df = make_df(spark, list(enumerate(labels_by_text.values())), LABELS_SCHEMA)
    model = train_toxicity(make_documents_df(spark, labels_by_text), labels_df, config)
    ratios = reference_ratios(labels_by_text, config)

    def extract_features(text: str | None) -> dict[int, float]:
        return {
            plain_hash(g): ratios[g] * math.log1p(n)
            for g, n in reference_ngrams(text).items()
            if g in ratios
        }

    feature_rows = list(map(extract_features, labels_by_text))
    column_sums = [
        sum(row.get(ngram, 0) for row in feature_rows)
        for ngram in sorted(map(plain_hash, ratios))
    ]
    assert len(ratios) > 1_000 and solver_inputs[0].transposed_times(
        np.ones(len(feature_rows))
    )[:-2] == pytest.approx(column_sums)

    def score_text(text: str | None) -> float:
        margin = model.bias + model.length_weight * math.log1p(len(text or "") / 1000)
        margin += sum(
            weights.get(ngram, 0) * value
            for ngram, value in extract_features(text).items()
        )
        return 1 / (1 + math.exp(-margin))

    weights = dict(zip(model.vocabulary.ngrams.tolist(), model.weights))
    texts = [*EDGE_CASE_TEXTS, *map(post, range(50, 80))]
    actual = index_by_key(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    assert actual == pytest.approx(dict(enumerate(map(score_text, texts))))


def test_classifies_unseen_posts(posts, model):
    predicted = index_by_key(
        score_toxicity(posts[0].filter("doc_id >= 400"), model), "doc_id", "predicted"
    )
    assert predicted == {doc_id: int(doc_id % 5 == 0) for doc_id in range(400, 600)}


def test_class_balancing_changes_only_bias(posts, model):
    unbalanced_model = train_toxicity(*posts, TrainingConfig(balance=0))
    clean_per_toxic = 4
    assert model.weights == pytest.approx(unbalanced_model.weights)
    assert model.bias - unbalanced_model.bias == pytest.approx(
        np.log(clean_per_toxic) / 2
    )


def test_model_trained_on_capped_sample_is_accurate(posts):
    model = train_toxicity(*posts, TrainingConfig(max_rows=300, max_entries=1_500))
    predicted = index_by_key(score_toxicity(posts[0], model), "doc_id", "predicted")
    assert (
        sum(prediction == (doc_id % 5 == 0) for doc_id, prediction in predicted.items())
        > 570
    )


def test_solver_input_respects_max_rows_with_duplicate_ids(posts, monkeypatch):
    docs_df, labels_df = posts
    row_counts = []

    def recording_solver(features, *args):
        row_counts.append(features.shape[0])
        return fit_logistic(features, *args)

    monkeypatch.setattr("fairtally.llm.toxicity.fit_logistic", recording_solver)
    train_toxicity(
        docs_df.withColumn("doc_id", col("doc_id") % 5),
        labels_df.filter("doc_id < 5"),
        TrainingConfig(max_rows=50),
    )
    assert row_counts == [50]


def test_detects_toxicity_at_end_of_long_text_without_flagging_length_alone(
    spark, model
):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 200_000),
        f"{prose(1, 200_000)} {' '.join(INSULTS * 2).upper()}",
    ]
    scores = index_by_key(
        score_toxicity(make_documents_df(spark, texts), model), "doc_id", "score"
    )
    assert (
        scores.pop(len(texts) - 1) > 0.9
        and scores[0] == scores[1]
        and all(0 <= s < 0.3 for s in scores.values())
    )


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark, model):
    rows = [
        (None, post(1001), "a"),
        (None, post(1001), "a"),
        (3, None, None),
        (4, post(1000), "b"),
    ]
    docs_df = make_df(spark, rows, "doc_id long, text string, score string")
    assert [row.predicted for row in score_toxicity(docs_df, model).collect()] == [
        0,
        0,
        0,
        1,
    ]
    assert to_multiset(drop_toxic(docs_df, model)) == to_multiset(rows[:3])
    assert score_toxicity(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("labelled", "highest"), [("false", 0.5), ("toxic = 0", 0.05)])
def test_predicts_no_toxicity_without_positive_examples(posts, labelled, highest):
    docs_df, labels_df = posts
    assert (
        score_toxicity(docs_df, train_toxicity(docs_df, labels_df.filter(labelled)))
        .agg(F.max("score"))
        .first()[0]
        <= highest
    )


def test_predicts_held_out_sample_labels(spark, data_dir):
    sample_dir = str(data_dir / "sf0.1")
    actual = index_by_key(
        toxicity_scores(spark, sample_dir), "doc_id", "held_out", "predicted"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, (held_out, _) in actual.items()
    )
    confusion_matrix = to_multiset(
        (row["toxic"], actual[row["doc_id"]][1])
        for row in read_sample_rows(sample_dir, "labels")
        if actual[row["doc_id"]][0]
    )
    assert (
        confusion_matrix[1, 1] > 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        and confusion_matrix[0, 1] < 0.005 * confusion_matrix[0, 0]
    )


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    flipped_label = when(
        crc32(col("doc_id").cast("string")) % 3 == 1, 1 - col("toxic")
    ).otherwise(col("toxic"))
    labels_df = spark.read.parquet(f"{sample}/labels.parquet")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.read.parquet(f"{sample}/documents.parquet").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert to_multiset(toxicity_scores(spark, str(tmp_path))) == to_multiset(
        toxicity_scores(spark, sample)
    )
