"""Resample the sources of a corpus to target weights, using only built-in Spark functions.

The budget is allocated in proportion to weight. A source that would exceed the epoch limit is capped, and its excess
is redistributed to the others by weight until none exceeds the limit (capped water-filling). Each source is then
repeated for as many full epochs as fit in its target. To fill the remainder, its documents are ordered by a seeded
hash (``draw``), and those below a cutoff (``cut``) get one extra copy.

Each source's sampling plan is a single row, so copy counts are computed row by row after a join. No source is ever
fully sorted or collected, and there may be as many sources as documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fairtally.llm.frames import salted_join, spare_name
from fairtally.operators.ranking import with_running_total
from fairtally.workspace import materialize

# Sizes are pre-aggregated into buckets by the top ten bits of the sampling hash.
_BAND_SHIFT = 54
_BYTES_PER_SOURCE = 128


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus size, with each source capped at ``max_epochs`` epochs.

    Per-source tables are broadcast up to ``max_broadcast_bytes``; larger ones use a salted join.
    """

    scale: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0
    max_broadcast_bytes: int = 16 << 20

    def __post_init__(self) -> None:
        if not (0 <= self.scale < float("inf") and 0 < self.max_epochs < float("inf")):
            raise ValueError(
                "scale must not be negative, max_epochs must be positive, and both must be finite"
            )


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin in ascending source order with nulls last."""
    sources = materialize(docs.select(col(source).alias("name")).distinct())
    flagged = sources.withColumns({"last": col("name").isNull(), "one": lit(1)})
    ranked = with_running_total(flagged, [], ["last", "name"], "one", "rank")
    weight = get(
        lit(list(map(float, cycle))), ((col("rank") - 1) % len(cycle)).cast("int")
    )
    return ranked.select(col("name").alias(source), weight.alias("weight"))


def allocate_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add a ``target`` column to a materialized DataFrame with ``source_size`` and ``weight`` columns.

    Each iteration collects only a count and two sums to the driver. The product of the uncapped weight and the
    unallocated budget shrinks at least fourfold per iteration, so few are needed regardless of the number of sources.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    water_level = 0.0
    prev_n_capped = None
    while True:
        is_capped = (weight > 0) & (weight * water_level >= cap)
        aggregates = (
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size"))),
            F.sum(when(~is_capped, weight)),
        )
        n_capped, capped_size, uncapped_weight = sources.agg(*aggregates).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * water_level))
        prev_n_capped = n_capped
        water_level = max(
            water_level, (budget - (capped_size or 0) * max_epochs) / uncapped_weight
        )


def _join_sources(df: DataFrame, sources: DataFrame, use_broadcast: bool) -> DataFrame:
    return (
        df.join(broadcast(sources), "key")
        if use_broadcast
        else salted_join(df, sources, "key", col("draw"))
    )


def _find_sampling_cutoffs(
    hashed_docs: DataFrame, sources: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Find the cutoff hash of each source with a remainder (``rest``), sorting only the bucket that contains it."""
    bucket = shiftright("draw", _BAND_SHIFT)
    size = col("size")
    remainder = col("rest")
    buckets = hashed_docs.groupBy("key", bucket.alias("band")).agg(
        F.sum(size).alias("size")
    )
    preceding_size = F.sum(size).over(Window.partitionBy("key").orderBy("band")) - size
    buckets = buckets.join(sources.select("key", "rest"), "key").withColumn(
        "rest", remainder - preceding_size
    )
    cutoff_buckets = materialize(
        buckets.filter((remainder > 0) & (remainder <= size)).select(
            "key", "band", "rest"
        )
    )

    candidates = _join_sources(hashed_docs, cutoff_buckets, use_broadcast).filter(
        bucket == col("band")
    )
    candidates = materialize(
        candidates.groupBy("key", "draw", "rest").agg(F.sum(size).alias("size"))
    )
    with_totals = with_running_total(candidates, ["key"], ["draw"], "size", "reached")
    running_total = col("reached")
    cutoffs = with_totals.filter(
        (running_total - size < remainder) & (remainder <= running_total)
    )
    return cutoffs.select(
        "key",
        col("draw").alias("cut"),
        (running_total - size / 2 <= remainder).alias("takes_cut"),
    )


def plan_copies(
    docs: DataFrame,
    weights: DataFrame,
    config: MixConfig = MixConfig(),
    id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's ``source_size`` and ``target``.

    ``size`` is an integer column, such as a word or token count. ``weights`` has ``source`` and ``weight`` columns.
    Each source's sampled size is within half a document of its target, and the sample depends only on the rows and
    the seed. If the budget cannot be met within the epoch caps, every weighted source is sampled up to its cap.

    Null is treated as a regular source. Null or negative sizes count as 0, as do missing, negative or non-finite
    weights; multiple weights for one source are summed. All rows are preserved. Rows with the same source, id and
    size, including null ids, are sampled together as one document. Existing columns with the output names are
    overwritten. ``docs`` is scanned four times, and all but the last scan read only the source, id and size columns,
    so materialize the size if it is expensive to compute.
    """
    join_key = struct(col(source).cast("string").alias("name")).alias("key")
    doc_size = greatest(col(size).cast("long"), lit(0))
    sample_hash = xxhash64(lit(config.seed).cast("long"), id, doc_size).alias("draw")
    hashed_docs = docs.select(join_key, sample_hash, doc_size.alias("size"))

    weight = col("weight").cast("double")
    valid_weights = (
        weights.filter((weight > 0) & (weight < float("inf")))
        .groupBy(join_key)
        .agg(F.sum(weight).alias("weight"))
    )
    sources = (
        hashed_docs.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(valid_weights, "key", "left")
    )
    sources = materialize(sources.fillna(0, ["weight"]))
    row_bytes = coalesce(octet_length("key.name"), lit(0)) + _BYTES_PER_SOURCE
    total_size, total_bytes = sources.agg(
        F.sum("source_size"), F.sum(row_bytes)
    ).first()
    use_broadcast = (total_bytes or 0) <= config.max_broadcast_bytes

    sources = allocate_targets(
        sources, config.scale * (total_size or 0), config.max_epochs
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = sources.withColumns(
        {"epochs": epochs, "rest": col("target") - epochs * col("source_size")}
    )
    plan = materialize(
        sources.join(
            _find_sampling_cutoffs(hashed_docs, sources, use_broadcast), "key", "left"
        )
    )

    has_extra_copy = (col("draw") < col("cut")) | (
        (col("draw") == col("cut")) & col("takes_cut")
    )
    copies = col("epochs") + when(has_extra_copy, 1).otherwise(0)
    planned = _join_sources(
        docs.select(join_key, sample_hash, struct("*").alias("row")),
        plan,
        use_broadcast,
    )
    plan_col = spare_name("plan")
    planned = planned.select(
        "row.*", struct("source_size", "target", copies.alias("copies")).alias(plan_col)
    )
    return planned.withColumns(
        {name: col(plan_col)[name] for name in ("source_size", "target", "copies")}
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig(), **columns: str
) -> DataFrame:
    """Explode the output of ``plan_copies`` into one row per copy, with a 1-based ``epoch`` column."""
    sampled = plan_copies(docs, weights, config, **columns).filter(col("copies") > 0)
    return sampled.withColumn("epoch", explode(sequence(lit(1), "copies")))
