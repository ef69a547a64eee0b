"""Tests for source mixing, checked per source against a water-filling reference that uses exact fractions."""

import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fairtally.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    mix_sources,
    plan_copies,
    word_count,
)
from fairtally.llm.queries import source_mix
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    read_sample_rows,
)
from tests.support import (
    to_multiset,
    index_by_key,
    spark_settings,
    collect_task_metrics,
)

DOCS = "doc_id long, source string, size long"
WEIGHTS = "source string, weight double"
RECIPE = MixConfig(scale=1.5, max_epochs=2)


def reference_targets(sizes: dict, weights: dict, config: MixConfig) -> dict:
    budget, targets = Fraction(config.scale) * sum(sizes.values()), dict.fromkeys(
        sizes, 0
    )
    unclamped = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    while unclamped:
        targets |= {
            source: budget * weight / sum(unclamped.values())
            for source, weight in unclamped.items()
        }
        over_cap = [
            source
            for source in unclamped
            if targets[source] > Fraction(config.max_epochs) * sizes[source]
        ]
        if not over_cap:
            break
        for source in over_cap:
            targets[source] = Fraction(config.max_epochs) * sizes[source]
            budget -= targets[source]
            del unclamped[source]
    return targets


def assert_matches_recipe(rows: list, weights: dict, config: MixConfig) -> None:
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in group) for source, group in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, config).items():
        group, epochs = by_source[source], target // max(sizes[source], 1)
        assert {row.source_size for row in group} == {sizes[source]}
        assert [row.target for row in group] == pytest.approx(
            [float(target)] * len(group), rel=1e-12
        )
        assert {row.copies for row in group} <= {
            epochs,
            min(epochs + 1, -(-config.max_epochs // 1)),
        }
        assert (
            abs(sum(row.copies * row.size for row in group) - target)
            <= max(row.size for row in group) / 2
        )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    sources = rng.choices([None, *"abcdefg"], [1, 900, 400, 200, 60, 20, 9, 3], k=6_000)
    rows = [
        (doc_id, source, int(rng.paretovariate(1.2) * 20))
        for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, DOCS)


def test_redistributed_budget_can_cap_another_source(spark):
    docs_df = make_df(spark, [(1, "a", 10), (2, "b", 40), (3, "c", 150)], DOCS)
    plan_df = plan_copies(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)), RECIPE)
    assert index_by_key(plan_df, "source", "target", "copies") == {
        "a": (20, 2),
        "b": (80, 2),
        "c": (200, 1),
    }


@pytest.mark.parametrize(
    "recipe",
    [RECIPE, MixConfig(0.3, 1), MixConfig(2, 2.5), MixConfig(9, 3), MixConfig(0, 1)],
    ids=str,
)
def test_targets_match_water_filling_and_are_met_within_tolerance(
    spark, corpus, recipe
):
    weights = {None: 0.5, "a": 1.0, "b": 3.0, "c": 0.25, "d": 2.0, "e": 1.0, "f": 0.0}
    plan_df = plan_copies(
        corpus, make_df(spark, list(weights.items()), WEIGHTS), recipe
    )
    assert_matches_recipe(plan_df.collect(), weights, recipe)


def test_mix_depends_on_seed_but_not_partitioning_or_join_strategy(spark, corpus):
    weights_df = assign_cyclic_weights(corpus, (5, 2, 1))
    baseline = to_multiset(plan_copies(corpus, weights_df, RECIPE))
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = plan_copies(
            corpus.repartition(7), weights_df, replace(RECIPE, max_broadcast_bytes=0)
        )
        assert to_multiset(salted_df) == baseline
        assert (
            "Broadcast" not in salted_df._jdf.queryExecution().executedPlan().toString()
        )
    assert (
        to_multiset(plan_copies(corpus, weights_df, replace(RECIPE, seed=1)))
        != baseline
    )


def test_mix_replicates_rows_and_preserves_extra_columns(spark):
    extra_columns = dict.fromkeys(
        ("key", "draw", "row", "salt", "weight", "cut", "copies"), lit("mine")
    )
    docs_df = make_df(
        spark, [(1, "a", 5), (2, "b", 5)], "number long, site string, tokens int"
    ).withColumns(extra_columns)
    weights_df = make_df(spark, [("a", 1)], "site string, weight int")
    mixed_df = mix_sources(
        docs_df, weights_df, MixConfig(2, 3), id="number", source="site", size="tokens"
    )
    assert to_multiset(mixed_df) == to_multiset(
        (1, "a", 5, *["mine"] * 6, 3, 5, 15.0, epoch) for epoch in (1, 2, 3)
    )


def test_handles_nulls_duplicates_invalid_weights_and_empty_input(spark):
    rows = [
        (None, None, 4),
        (None, None, 4),
        (1, None, None),
        (2, "a", -3),
        (3, "b", 2),
        (4, "c", 2),
    ]
    weights = [
        (None, 1.0),
        (None, 2.0),
        ("a", 1.0),
        ("b", float("nan")),
        ("c", None),
        ("c", -1.0),
        ("unknown", 9.0),
    ]
    docs_df = make_df(spark, rows, DOCS)
    weights = make_df(spark, weights, WEIGHTS)
    expected_plan = [(8, 16.0, 2)] * 3 + [(0, 0.0, 0), (2, 0.0, 0), (2, 0.0, 0)]
    assert to_multiset(plan_copies(docs_df, weights, RECIPE)) == to_multiset(
        row + plan_values for row, plan_values in zip(rows, expected_plan)
    )
    assert (
        plan_copies(
            docs_df.limit(0), assign_cyclic_weights(docs_df.limit(0), [1]), RECIPE
        ).collect()
        == []
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    sources = ["", "Z", "a", "é", "～", "😀", None]
    docs_df = make_df(spark, [(1, source, 1) for source in reversed(sources * 2)], DOCS)
    assert index_by_key(
        assign_cyclic_weights(docs_df, (5, 2, 1)), "source", "weight"
    ) == dict(zip(sources, (5, 2, 1) * 3))


def test_word_count_splits_on_ascii_whitespace(spark):
    counts_df = make_documents_df(spark, EDGE_CASE_TEXTS).withColumn(
        "size", word_count("text")
    )
    assert index_by_key(counts_df, "text", "size") == {
        text: len((text or "").encode().split()) for text in EDGE_CASE_TEXTS
    }


def test_skewed_source_avoids_full_shuffle(spark):
    n_docs = 2_000_000
    docs_df = spark.range(n_docs).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'cold', 'hot') AS source", "id % 97 AS size"
    )
    weights_df = make_df(spark, [("hot", 3.0), ("cold", 2.0)], WEIGHTS)
    totals = []

    def run_mix() -> None:
        grouped = plan_copies(docs_df, weights_df, RECIPE).groupBy("target")
        totals.extend(grouped.agg(F.sum(col("copies") * col("size"))).collect())

    assert collect_task_metrics(spark, run_mix)["shuffled"] < n_docs / 20
    assert [abs(total - target) <= 48 for target, total in totals] == [True, True]


def test_sample_mix_matches_reference_without_python_udfs(spark, sample, odd):
    data_dir = odd or sample
    mixed_df = source_mix(spark, data_dir)
    docs = read_sample_rows(data_dir, "documents")
    rows = mixed_df.collect()
    sources = sorted(
        {doc["source"] for doc in docs}, key=lambda source: (source is None, source)
    )
    assert_matches_recipe(
        rows,
        {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)},
        RECIPE,
    )
    expected_sizes = Counter(
        (doc["doc_id"], len((doc["text"] or "").encode().split())) for doc in docs
    )
    assert Counter((row.doc_id, row.size) for row in rows) == expected_sizes
    assert all(row.taken == row.copies * row.size for row in rows)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
