"""Exact top-k search by inner product, pruned with segment statistics at several resolutions.

Based on Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding" (2012). Split two
vectors into the same segments. With n the length of a segment, m its mean and s its standard deviation,

    |x - y|^2  >=  sum of n * ((m_x - m_y)^2 + (s_x - s_y)^2).

The statistics preserve a vector's norm, so this lower bound on the distance gives an upper bound on the inner
product, the sum of n * (m_x * m_y + s_x * s_y). It tightens as the segments shrink. Each pair is checked from
coarse to fine and pruned once its bound falls below the query's current k-th best score; only the remaining
candidates are scored exactly. On noise-like vectors a resolution prunes nothing, so it is skipped and retried
with exponential backoff.

Queries and rows are hash-partitioned into blocks and each pair of blocks is searched by one task, so neither side
is broadcast or held in memory in full.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from fairtally.llm.arrays import concat_ranges
from fairtally.workspace import materialize_all

_NO_SCORE = np.iinfo(np.int64).min
_MAX_TASKS = 1 << 16
_QUERIES_AT_ONCE = 256
_FIRST_ROWS = 256
_ROWS_AT_ONCE = 4096
_COMPONENTS_AT_ONCE = 1 << 16
# Above this fraction of remaining pairs, one dense matrix product is faster than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 32


@dataclass(frozen=True)
class BlockLimits:
    """Approximate per-task limits on queries, rows, and the vector ``components`` of either side.

    Each row is shuffled once per query block, so blocks are as large as these limits allow. The limits do not
    affect results.
    """

    queries: int = 1 << 15
    rows: int = 1 << 16
    components: int = 1 << 22

    def grid(
        self, n_queries: int, n_rows: int, dimension: int, cores: int
    ) -> tuple[int, int]:
        """Return the numbers of query and row blocks. Rows are split further if cores would otherwise be idle."""
        max_vectors = max(1, self.components // max(1, dimension))
        n_query_blocks = max(1, math.ceil(n_queries / min(self.queries, max_vectors)))
        # Each row block builds its score thresholds from scratch, so a small block would prune little.
        n_parallel_blocks = min(cores // n_query_blocks, n_rows // _ROWS_AT_ONCE)
        return n_query_blocks, max(
            1, math.ceil(n_rows / min(self.rows, max_vectors)), n_parallel_blocks
        )


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for every component, as longs; null if any component is null or not finite."""
    doubles = (col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    all_finite = forall(doubles, lambda x: F.abs(x) < float("inf"))
    return when(all_finite, transform(doubles, lambda x: floor(scale * x)))


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int,
    id: str = "vec_id",
    vector: str = "vector",
    blocks: BlockLimits = BlockLimits(),
) -> DataFrame:
    """Return up to ``k`` top-scoring rows per query: ``query_id``, one-based ``rank``, ``id``, ``score``.

    Both inputs have an integer ``id`` and an integer ``vector``; other columns are ignored. The score is the
    inner product, ties go to the smaller id, and a query never matches the row with its own id. Rows with a null
    id, vector or vector component are dropped. Duplicate ids keep their lexicographically smallest vector.
    Shorter vectors are padded with zeros. A score that overflows a long raises an error.
    """
    queries, rows = materialize_all(
        _clean_vectors(queries, id, vector), _clean_vectors(rows, id, vector)
    )
    (n_queries, n_rows), dimensions = zip(
        _get_count_and_dimension(queries), _get_count_and_dimension(rows)
    )
    cores = rows.sparkSession.sparkContext.defaultParallelism
    n_query_blocks, n_row_blocks = blocks.grid(
        n_queries, n_rows, max(dimensions), cores
    )
    # Block pairs are small but compute-heavy, so base the task count on their number rather than on data size.
    n_tasks = min(n_query_blocks * n_row_blocks, _MAX_TASKS)

    def hash_to_block(n_blocks: int) -> Column:
        return pmod(F.hash("id"), lit(n_blocks))

    def replicate_to_blocks(n_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(n_blocks - 1)))

    def group_by_block_pair(df: DataFrame, query_block: Column, row_block: Column):
        df = df.select(
            "*", query_block.alias("query_block"), row_block.alias("row_block")
        )
        # Assign block pairs round-robin to avoid skew: hashing would give some tasks several and others none.
        task_id = (
            col("query_block").cast("long") * n_row_blocks + col("row_block")
        ) % n_tasks
        df = df.withColumn("task", task_id.cast("int")).repartitionById(n_tasks, "task")
        return df.groupBy("task", "query_block", "row_block")

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        return search_block(query_block, row_block, k)[0]

    cogrouped = group_by_block_pair(
        queries, hash_to_block(n_query_blocks), replicate_to_blocks(n_row_blocks)
    ).cogroup(
        group_by_block_pair(
            rows, replicate_to_blocks(n_query_blocks), hash_to_block(n_row_blocks)
        )
    )
    candidates_df = cogrouped.applyInArrow(search, "query_id long, id long, score long")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), col("id").alias(id), "score"
    ).filter(col("rank") <= k)


def _clean_vectors(rows: DataFrame, id: str, vector: str) -> DataFrame:
    rows = rows.select(
        col(id).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    is_valid = col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    return rows.filter(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _get_count_and_dimension(vectors: DataFrame) -> tuple[int, int]:
    """Return the number of vectors and their maximum length."""
    count, dimension = vectors.agg(F.count("*"), F.max(size("vector"))).first()
    return count, dimension or 0


class _Vectors:
    """Vectors sorted by id. Their segment ``statistics`` are computed lazily and cached."""

    def __init__(self, ids: np.ndarray, values: np.ndarray) -> None:
        self.ids, self.values = ids, values
        self.norms = np.linalg.norm(values.astype(float), axis=1)
        self.statistics = cache(partial(segment_statistics, values))

    @cached_property
    def floats(self) -> np.ndarray:
        return self.values.astype(float)


@dataclass
class Resolution:
    """One segment ``length``, with counts of the pairs it has checked and pruned, and its backoff state."""

    length: int
    n_tried: int = 0
    n_pruned: int = 0
    _rest: int = 0
    _turns_to_wait: int = 0

    def takes_turn(self) -> bool:
        self._turns_to_wait -= 1
        return self._turns_to_wait < 0

    def record(self, n_tried: int, n_remaining: int) -> None:
        """Update the counts, and back off if too few pairs were pruned.

        A bound costs 2 / ``length`` of an exact score, so it must prune at least that fraction to break even.
        """
        self.n_tried, self.n_pruned = (
            self.n_tried + n_tried,
            self.n_pruned + n_tried - n_remaining,
        )
        is_cost_effective = (n_tried - n_remaining) * self.length >= 2 * n_tried
        self._turns_to_wait = self._rest = (
            0 if is_cost_effective else 2 * self._rest + 1
        )


def _build_resolutions(dimension: int) -> list[Resolution]:
    return [
        Resolution(length) for length in (512, 128, 32, 8) if length < dimension
    ] + [Resolution(4)]


def segment_statistics(vectors: np.ndarray, length: int) -> np.ndarray:
    """Return segment means and standard deviations, scaled so their inner products bound those of the vectors."""
    padded = np.pad(vectors.astype(float), ((0, 0), (0, -vectors.shape[1] % length)))
    segments = padded.reshape(len(vectors), -1, length)
    return np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)


def _iter_chunks(
    block: pa.Table, dimension: int, initial_size: int, max_size: int
) -> Iterator[_Vectors]:
    """Yield a block's vectors in chunks growing from ``initial_size`` to ``max_size``, to set thresholds early."""
    block = block.sort_by("id")
    ids = block["id"].to_numpy()
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    values = np.zeros((len(ids), dimension), np.int64)
    values[np.arange(dimension) < lengths[:, None]] = pc.list_flatten(
        block["vector"]
    ).to_numpy()
    start = 0
    while start < len(ids):
        end = start + min(max(3 * start, initial_size), max_size)
        yield _Vectors(ids[start:end], values[start:end])
        start = end


def search_block(
    query_block: pa.Table, row_block: pa.Table, k: int
) -> tuple[pa.Table, list[Resolution]]:
    """Search one block pair, returning the top ``k`` rows per query and each resolution's pruning counts."""
    results = [np.empty((3, 0), np.int64)]
    resolutions = []
    if len(query_block) and len(row_block):
        max_lengths = (
            pc.max(pc.list_value_length(block["vector"])).as_py()
            for block in (query_block, row_block)
        )
        dimension = max(1, *max_lengths)
        chunks = list(_iter_chunks(row_block, dimension, _FIRST_ROWS, _ROWS_AT_ONCE))
        resolutions = _build_resolutions(dimension)
        for queries in _iter_chunks(
            query_block, dimension, _QUERIES_AT_ONCE, _QUERIES_AT_ONCE
        ):
            results.append(_find_top_k_rows(queries, chunks, resolutions, k))
    return pa.table(list(np.hstack(results)), ["query_id", "id", "score"]), resolutions


def _find_top_k_rows(
    queries: _Vectors, chunks: list[_Vectors], resolutions: list[Resolution], k: int
) -> np.ndarray:
    """Return the query ids, row ids and scores of the top ``k``. Rows are scanned by id, so later rows lose ties."""
    top_k = np.empty((3, 0), np.int64)
    thresholds = np.full(len(queries.ids), _NO_SCORE)
    for rows in chunks:
        # Nothing can be pruned until at least one query has a score threshold.
        candidate_mask = _compute_candidate_mask(
            queries,
            rows,
            thresholds,
            resolutions if (thresholds > _NO_SCORE).any() else [],
        )
        query_idx, row_idx, scores = _score_candidates(
            queries, rows, candidate_mask, thresholds, k
        )
        top_k = np.hstack([top_k, [query_idx, rows.ids[row_idx], scores]])
        top_k = top_k[:, np.lexsort((-top_k[2], top_k[0]))]
        starts = np.searchsorted(top_k[0], np.arange(len(thresholds) + 1))
        has_k_rows = np.diff(starts) >= k
        thresholds[has_k_rows] = top_k[2, starts[:-1][has_k_rows] + k - 1]
        top_k = top_k[:, concat_ranges(starts[:-1], np.minimum(np.diff(starts), k))]
    return np.stack([queries.ids[top_k[0]], top_k[1], top_k[2]])


def _pairs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def _compute_candidate_mask(
    queries: _Vectors,
    rows: _Vectors,
    thresholds: np.ndarray,
    resolutions: list[Resolution],
) -> np.ndarray:
    """Return a mask of the pairs whose bound exceeds the query's threshold at every resolution not in backoff."""
    # Scores are integers, and the tolerance is far larger than the rounding error of a bound.
    min_bounds = thresholds + 0.5 - 1e-9 * queries.norms * rows.norms.max()
    candidate_mask = np.ones((len(queries.ids), len(rows.ids)), bool)
    candidate_mask[
        np.intersect1d(queries.ids, rows.ids, assume_unique=True, return_indices=True)[
            1:
        ]
    ] = False
    for resolution in filter(Resolution.takes_turn, resolutions):
        query_stats = queries.statistics(resolution.length)
        row_stats = rows.statistics(resolution.length)
        if (
            n_candidates := np.count_nonzero(candidate_mask)
        ) >= _DENSITY_THRESHOLD * candidate_mask.size:
            candidate_mask &= query_stats @ row_stats.T >= min_bounds[:, None]
        else:
            query_idx, row_idx = _pairs(candidate_mask)
            candidate_mask[query_idx, row_idx] = (
                _products(query_stats, row_stats, query_idx, row_idx)
                >= min_bounds[query_idx]
            )
        resolution.record(n_candidates, np.count_nonzero(candidate_mask))
    return candidate_mask


def _score_candidates(
    queries: _Vectors,
    rows: _Vectors,
    candidate_mask: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact score of candidates that exceed their query's threshold."""
    max_abs_score = queries.norms.max() * rows.norms.max()
    # Double-precision arithmetic is exact for integers of this size.
    if (
        max_abs_score < 2**52
        and np.count_nonzero(candidate_mask) >= _DENSITY_THRESHOLD * candidate_mask.size
    ):
        scores = queries.floats @ rows.floats.T
        candidate_mask &= scores > thresholds[:, None].astype(float)
        if np.count_nonzero(candidate_mask) > 8 * k * len(candidate_mask):
            candidate_mask &= (
                scores
                >= np.partition(np.where(candidate_mask, scores, -np.inf), -k)[
                    :, -k, None
                ]
            )
        query_idx, row_idx = _pairs(candidate_mask)
        return query_idx, row_idx, scores[query_idx, row_idx].astype(np.int64)
    query_idx, row_idx = _pairs(candidate_mask)
    if (
        max_abs_score >= 2**63
        and (
            abs(_products(queries.floats, rows.floats, query_idx, row_idx)) >= 2**63
        ).any()
    ):
        raise OverflowError(
            "an inner product does not fit a long; quantize with a smaller scale"
        )
    scores = _products(queries.values, rows.values, query_idx, row_idx)
    above_threshold = scores > thresholds[query_idx]
    return query_idx[above_threshold], row_idx[above_threshold], scores[above_threshold]


def _products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Return the row-wise inner products of ``left[left_idx]`` and ``right[right_idx]``."""
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, _COMPONENTS_AT_ONCE // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return products
