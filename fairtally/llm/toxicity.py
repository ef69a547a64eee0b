"""Score texts for toxicity with a linear model over character n-grams.

Each n-gram's feature is scaled by its naive Bayes log-count ratio, following Wang and Manning, "Baselines and
Bigrams" (2012), so the logistic regression penalizes discriminative n-grams less. Regularization makes the weights
sparse, which keeps the thousands of harmless n-grams in a long text from adding up to a false positive. Spark
counts the n-grams, and only the informative ones are passed to the solver. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, log, sqrt, xxhash64

from fairtally.llm.arrays import (
    GOLDEN_RATIO_64,
    SPACE,
    RaggedArray,
    change_mask,
    code_points,
    list_values,
    offsets_to_row_ids,
)
from fairtally.llm.frames import (
    apply_blockwise,
    sanitize_text,
    struct_array,
    iter_text_blocks,
    with_struct_fields,
)
from fairtally.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from fairtally.workspace import materialize

MIN_NGRAM, MAX_NGRAM = 3, 6
THRESHOLD = 0.7
_ROW_BITS = np.uint64(20)
_FILTER_BITS = 20
_MAX_BUFFERED_COUNTS = 1 << 21


@dataclass(frozen=True)
class TrainingConfig:
    """Sample limits, feature selection thresholds and regularization settings for training.

    Training uses the ``max_rows`` labelled ids with the smallest hashes, each with its full text. An n-gram becomes
    a feature if its absolute log-count ratio is at least ``min_ratio`` and ``min_z`` standard errors from zero.
    The solver takes texts, also in hash order, up to a total of ``max_entries`` feature entries and at most
    ``max_rows`` texts, even if many share an id.
    Ratios are smoothed with a pseudo-count of ``prior_uses`` texts, split proportionally between the classes.

    Toxic texts are rare, so an unadjusted fit has low recall. ``balance`` shifts the scores from the sample's class
    prior (0) to a uniform prior (1). Higher values increase both recall and false positives.
    """

    max_rows: int = 50_000
    max_entries: int = 2_000_000
    min_ratio: float = 1.5
    min_z: float = 2.5
    prior_uses: float = 8.0
    l1: float = 0.1
    l2: float = 0.05
    balance: float = 0.5


@dataclass(frozen=True)
class _Vocabulary:
    """Sorted n-gram hashes, each with its log-count ratio."""

    ngrams: np.ndarray
    ratios: np.ndarray

    def counts(self, texts: pa.Array) -> SparseMatrix:
        """Return a matrix of occurrence counts, with one row per text and one column per n-gram."""
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        matches = []
        prefilter[_filter_slots(self.ngrams)] = True
        for rows, ngrams, valid in _hash_ngrams(texts):
            candidates = np.flatnonzero(prefilter[_filter_slots(ngrams)] & valid)
            columns = np.searchsorted(self.ngrams, ngrams[candidates])
            in_vocabulary = self.ngrams.take(columns, mode="clip") == ngrams[candidates]
            matches.append(
                rows[candidates[in_vocabulary]] << 32 | columns[in_vocabulary]
            )
        cells, counts = np.unique(np.concatenate(matches), return_counts=True)
        return SparseMatrix(
            *np.divmod(cells, 1 << 32), counts, (len(texts), len(self.ngrams))
        )

    def features(self, counts: SparseMatrix) -> SparseMatrix:
        """Convert counts to features: each n-gram's ratio times ``log(1 + count)``."""
        return counts._replace(
            values=self.ratios[counts.columns] * np.log1p(counts.values)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with n-gram weights, a text-length weight that corrects for chance matches, and a bias."""

    vocabulary: _Vocabulary
    weights: np.ndarray
    length_weight: float
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        features = self.vocabulary.features(self.vocabulary.counts(texts))
        return pa.array(
            sigmoid(
                features.times(self.weights)
                + self.length_weight * _log_lengths(texts)
                + self.bias
            )
        )


def _filter_slots(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _log_lengths(texts: pa.Array) -> np.ndarray:
    return np.log1p(pc.utf8_length(texts).to_numpy() / 1000)


def _hash_ngrams(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each n-gram size, yield the row index, lower-cased n-gram hash and validity flag at every position.

    An n-gram is valid if it lies within one word and its surrounding spaces. The low bits of each hash are cleared
    to make room for a row index.
    """
    points, offsets = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    points = np.maximum(points, SPACE).astype(np.uint64)
    rows = offsets_to_row_ids(offsets)
    in_word = points != SPACE
    hashes = (points[:-1] * GOLDEN_RATIO_64 + points[1:]) * GOLDEN_RATIO_64
    valid = np.ones(len(points) - 1, bool)
    for size in range(3, MAX_NGRAM + 1):
        hashes = (hashes[:-1] + points[size - 1 :]) * GOLDEN_RATIO_64
        valid = valid[:-1] & in_word[size - 2 : -1]
        if size >= MIN_NGRAM:
            yield rows[: len(hashes)], hashes >> _ROW_BITS << _ROW_BITS, valid


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit a model to the texts in ``docs`` that ``labels`` marks as 0 or 1, using only the text and label.

    Rows with a null id or any other label are dropped, and a null text is treated as empty. Texts are deduplicated.
    An id or text with conflicting labels is treated as toxic. With no labelled rows, every score is 0.5.
    """
    labels = labels.select(col(id).alias("id"), col(label).cast("int").alias("toxic"))
    labels = labels.filter(col("id").isNotNull() & col("toxic").isin(0, 1))
    sampled_labels_df = (
        labels.groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(xxhash64("id"))
        .limit(config.max_rows)
    )
    labelled_df = docs.select(col(id).alias("id"), col(text).alias("text")).join(
        broadcast(sampled_labels_df), "id"
    )
    sample_df = materialize(
        labelled_df.groupBy(sanitize_text("text").alias("text")).agg(
            F.max("toxic").alias("toxic")
        )
    )

    vocabulary = _select_informative_ngrams(sample_df, config)
    features, targets = _build_design_matrix(sample_df, vocabulary, config)
    l1 = np.append(np.full(len(vocabulary.ngrams), config.l1), [0, 0])
    *weights, length_weight, bias = fit_logistic(features, targets, l1, config.l2)
    if 0 < (n_toxic := targets.sum()) < len(targets):
        bias += config.balance * np.log((len(targets) - n_toxic) / n_toxic)
    nonzero = np.flatnonzero(weights)
    vocabulary = _Vocabulary(vocabulary.ngrams[nonzero], vocabulary.ratios[nonzero])
    # Cap the length weight at 0: it may offset chance matches, but must not flag texts longer than any in the sample.
    return ToxicityModel(
        vocabulary, np.array(weights)[nonzero], min(length_weight, 0.0), bias
    )


def _select_informative_ngrams(
    sample_df: DataFrame, config: TrainingConfig
) -> _Vocabulary:
    by_ngram = sample_df.mapInArrow(
        _count_ngrams, "ngram long, clean long, toxic long"
    ).groupBy("ngram")
    counts_df = materialize(
        by_ngram.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )
    total_clean, total_toxic = (
        total or 1 for total in counts_df.agg(F.sum("clean"), F.sum("toxic")).first()
    )

    def log_count_ratio(toxic_smoothing: float, clean_smoothing: float) -> Column:
        return log((col("toxic") + toxic_smoothing) / total_toxic) - log(
            (col("clean") + clean_smoothing) / total_clean
        )

    abs_ratio = F.abs(log_count_ratio(1, 1))
    z_score = abs_ratio / sqrt(1 / (col("clean") + 1) + 1 / (col("toxic") + 1))
    informative_df = counts_df.filter(
        (abs_ratio >= config.min_ratio) & (z_score >= config.min_z)
    )
    prior = config.prior_uses / (total_toxic + total_clean)
    ratio = log_count_ratio(prior * total_toxic, prior * total_clean)
    features = informative_df.select("ngram", ratio.alias("ratio")).toArrow()
    ngrams = features["ngram"].to_numpy().view(np.uint64)
    return _Vocabulary(
        np.sort(ngrams), features["ratio"].to_numpy()[np.argsort(ngrams)]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts containing each n-gram, pre-aggregating within the task as memory allows."""

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        by_ngram = pa.concat_tables(partial_counts).group_by("ngram", use_threads=False)
        sums = by_ngram.aggregate([("clean", "sum"), ("toxic", "sum")])
        return sums.rename_columns({"clean_sum": "clean", "toxic_sum": "toxic"})

    buffer = []
    for block, texts in iter_text_blocks(batches):
        ngram_row_keys = np.concatenate(
            [
                (ngrams | rows.view(np.uint64))[valid]
                for rows, ngrams, valid in _hash_ngrams(texts)
            ]
        )
        ngram_row_keys.sort()
        ngram_row_keys = ngram_row_keys[change_mask(ngram_row_keys)]
        ngrams = ngram_row_keys >> _ROW_BITS << _ROW_BITS
        starts = np.flatnonzero(change_mask(ngrams))
        toxic_counts = np.add.reduceat(
            block["toxic"].to_numpy()[(ngram_row_keys ^ ngrams).view(np.int64)],
            starts,
            dtype=np.int64,
        )
        clean_counts = np.diff(starts, append=len(ngram_row_keys)) - toxic_counts
        buffer.append(
            pa.table(
                {
                    "ngram": ngrams[starts].view(np.int64),
                    "clean": clean_counts,
                    "toxic": toxic_counts,
                }
            )
        )
        if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
            buffer = [merge_counts(buffer)]
            if 2 * len(buffer[0]) > _MAX_BUFFERED_COUNTS:
                yield from buffer.pop().to_batches(1 << 16)
    if buffer:
        yield from merge_counts(buffer).to_batches(1 << 16)


def _build_design_matrix(
    sample_df: DataFrame, vocabulary: _Vocabulary, config: TrainingConfig
) -> tuple[SparseMatrix, np.ndarray]:
    """Return the sample's design matrix (n-gram features, then a length column and a bias column) and labels."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, counts, _ = vocabulary.counts(texts)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        columns, counts = (
            RaggedArray(array.astype(np.int32), offsets).to_lists()
            for array in (columns, counts)
        )
        return struct_array(columns=columns, counts=counts, length=_log_lengths(texts))

    feature_struct = apply_blockwise(
        extract_features,
        "columns array<int>, counts array<int>, length double",
        col("text"),
    )
    features_df = materialize(
        with_struct_fields(sample_df, feature_struct)
        .withColumn("turn", xxhash64("text"))
        .drop("text")
    )
    ordered_sizes_df = features_df.select(
        "turn", F.size("columns").alias("size")
    ).orderBy("turn")
    sizes = ordered_sizes_df.limit(config.max_rows + 1).toArrow()
    cumulative_entries = np.cumsum(
        sizes["size"].to_numpy()[: config.max_rows], dtype=np.int64
    )
    n_within_limit = np.searchsorted(cumulative_entries, config.max_entries, "right")
    if n_within_limit < len(sizes):
        features_df = features_df.filter(
            col("turn") < sizes["turn"][n_within_limit].as_py()
        )

    table = features_df.toArrow().sort_by("turn")
    row_ids = np.arange(len(table))
    n_ngrams = len(vocabulary.ngrams)
    indices, counts = (
        list_values(table[column].combine_chunks()) for column in ("columns", "counts")
    )
    ngram_features = vocabulary.features(
        SparseMatrix(
            offsets_to_row_ids(indices.offsets),
            indices.values,
            counts.values,
            (len(table), n_ngrams),
        )
    )
    rows = [ngram_features.rows, row_ids, row_ids]
    columns = [ngram_features.columns, np.repeat([n_ngrams, n_ngrams + 1], len(table))]
    values = [ngram_features.values, table["length"].to_numpy(), np.ones(len(table))]
    return (
        SparseMatrix(
            *map(np.concatenate, (rows, columns, values)), (len(table), n_ngrams + 2)
        ),
        table["toxic"].to_numpy(),
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the likelihood, from 0 to 1, that the whole text is toxic. A null text is scored as empty."""
    return apply_blockwise(
        model.scores, "double", sanitize_text(text), block_size=1 << 17
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Add or replace the columns ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    All rows are preserved, including duplicates.
    """
    scored_df = docs.withColumn("score", toxicity_score(text, model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(toxicity_score(text, model) < threshold)
