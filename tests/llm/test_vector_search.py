"""Tests for top-k vector search against brute-force scoring of all pairs."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from fairtally.llm.queries import nearest_embeddings
from fairtally.llm.vector_search import (
    BlockLimits,
    quantize_vector,
    search_block,
    segment_statistics,
    top_inner_products,
)
from tests.llm.corpus import make_df, read_sample_rows
from tests.support import to_multiset, index_by_key

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(vectors: dict[int, list[int]], k: int) -> list[tuple]:
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 20 == 0):
        scores = [
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return results


def search(vectors_df, k: int, **options):
    return top_inner_products(
        vectors_df.filter(col("vec_id") % 20 == 0), vectors_df, k, **options
    )


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    vectors = np.random.default_rng(0).integers(-40, 40, (200, 61))
    bounds = [
        (stats := segment_statistics(vectors, length)) @ stats.T
        for length in (32, 8, 2)
    ] + [vectors @ vectors.T]
    assert all(
        (coarse >= fine - 1e-6).all() for coarse, fine in zip(bounds, bounds[1:])
    )


@pytest.mark.parametrize(
    "blocks",
    [BlockLimits(), BlockLimits(queries=40, rows=700)],
    ids=["one block", "many blocks"],
)
@pytest.mark.parametrize("shape", ["noise", "ties", "smooth", "huge"])
def test_top_k_matches_brute_force(spark, shape, blocks):
    noise = np.random.default_rng(1).integers(-30, 30, (2_600, 37))
    matrix = {
        "noise": noise,
        "ties": noise[:, :3] // 20,
        "smooth": noise.cumsum(axis=1),
        "huge": noise + 2**28,
    }[shape]
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist(), start=-100))
    result_df = search(
        make_df(spark, list(vectors.items()), VECTORS_SCHEMA), 20, blocks=blocks
    )
    assert to_multiset(result_df) == to_multiset(reference_top_k(vectors, 20))


def measure_pruning(vectors: np.ndarray) -> tuple[float, float]:
    """Return the number of bounds evaluated and pairs pruned by a search, each as a fraction of all pairs."""
    block = pa.table({"id": np.arange(len(vectors)), "vector": list(vectors)})
    actual, resolutions = search_block(block[::20], block, 20)
    scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    scores[np.arange(len(scores)), 20 * np.arange(len(scores))] = -np.inf
    assert actual["score"].to_pylist() == np.sort(scores)[:, :-21:-1].ravel().tolist()
    return tuple(
        np.sum(
            [(resolution.n_tried, resolution.n_pruned) for resolution in resolutions],
            axis=0,
        )
        / scores.size
    )


def test_bounds_prune_smooth_vectors_and_back_off_on_noise():
    noise = np.random.default_rng(2).integers(-30, 31, (20_000, 64))
    assert measure_pruning(noise.cumsum(axis=1))[1] > 0.95
    assert measure_pruning(noise)[0] < 0.6


@pytest.mark.parametrize("dimension", [3, 64, 4_096])
def test_block_size_respects_component_limit(dimension):
    sizes = 5 * 10**6, 10**8
    for size, n_blocks in zip(sizes, BlockLimits().grid(*sizes, dimension, cores=8)):
        assert size / n_blocks * dimension <= BlockLimits.components


def test_grid_uses_idle_cores_without_creating_tiny_blocks():
    assert BlockLimits().grid(3_000, 60_000, 64, cores=8) == (1, 8)
    assert (
        BlockLimits().grid(25, 500, 64, cores=8)
        == BlockLimits().grid(0, 0, 0, cores=8)
        == (1, 1)
    )


def test_handles_nulls_short_vectors_duplicates_and_column_collisions(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (1, [3]),
        (1, [4, 0]),
        (2, []),
        (3, None),
        (20, [1, None]),
        (None, [9, 9]),
        (5, [-1, 0, 7]),
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).withColumns(
        {"score": lit("x"), "id": lit(1)}
    )
    assert to_multiset(search(vectors_df, 20)) == to_multiset(
        [(0, 1, 1, 3), (0, 2, 2, 0), (0, 3, 5, -1)]
    )
    assert (
        search(vectors_df.limit(0), 20).collect()
        == search(vectors_df.filter("vec_id = 0"), 20).collect()
        == []
    )


def test_score_overflow_raises(spark):
    with pytest.raises(PythonException, match="does not fit a long"):
        search(
            make_df(spark, [(0, [2**40]), (1, [2**40])], VECTORS_SCHEMA), 1
        ).collect()


def test_only_finite_vectors_are_quantized(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        [1.0, math.nan],
        [math.inf],
        [-math.inf],
        [1.0, None],
        None,
    ]
    vectors_df = make_df(
        spark, list(enumerate(vectors)), "id long, vector array<float>"
    )
    actual = index_by_key(
        vectors_df.withColumn("vector", quantize_vector("vector", 64)), "id", "vector"
    )
    assert actual == {0: [32, -1, 0]} | dict.fromkeys(range(1, 6))


def test_sample_matches_brute_force(spark, sample):
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]]
        for row in read_sample_rows(sample, "embeddings")
    }
    assert to_multiset(nearest_embeddings(spark, sample)) == to_multiset(
        reference_top_k(vectors, 20)
    )
