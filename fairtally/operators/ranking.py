"""Ranks and running totals that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, spark_partition_id

from fairtally.operators.joins import join_summary, stacked
from fairtally.workspace import materialize


def with_ranks(
    df: DataFrame, score_col: str, rank_specs: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ranks by descending ``score_col``. As with SQL ``RANK``, ties share a rank and leave a gap.

    ``rank_specs`` maps each output column to its partition columns (empty for a global rank). A rank is
    one plus the number of rows with a higher score, so only the distinct scores need sorting.
    This suits low-cardinality scores such as points.
    """
    ranked = df = materialize(df)
    for rank_col, partition_by in rank_specs.items():
        higher_scores = (
            Window.partitionBy(*partition_by)
            .orderBy(desc(score_col))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rank = 1 + coalesce(F.sum("count").over(higher_scores), lit(0))
        rank_lookup = (
            df.groupBy(*partition_by, score_col)
            .count()
            .select(*partition_by, score_col, rank.alias(rank_col))
        )
        ranked = join_summary(ranked, rank_lookup, [*partition_by, score_col])
    return ranked


def with_high_cardinality_rank(
    df: DataFrame, score_col: str, rank_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a rank as in ``with_ranks``, for a score that is nearly unique per row, such as a mean."""
    df = materialize(df)
    rank_lookup = (
        df.groupBy(*partition_by, score_col)
        .count()
        .withColumn("_descent", -col(score_col))
    )
    rank_lookup = with_running_total(
        rank_lookup, partition_by, ["_descent"], "count", "_reached"
    )
    rank_lookup = rank_lookup.select(
        *partition_by, score_col, (col("_reached") - col("count") + 1).alias(rank_col)
    )
    return join_summary(df, rank_lookup, [*partition_by, score_col])


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    total_col: str,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` per key. ``order_by`` must be unique within a key.

    Rows are range-partitioned evenly, so a hot key spans many partitions. Each partition is summed independently,
    offset by the total of the preceding ones; only the per-partition subtotals are processed in a single task.
    If ``keys`` is empty, the running total is global. Keys and values must not be null.
    """
    if not keys:
        return with_running_total(
            df.withColumn("_all", lit(0)), ["_all"], order_by, value_col, total_col
        ).drop("_all")
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    subtotals = partitioned.groupBy(*keys, "_slice").agg(
        F.sum(value_col).alias("_subtotal")
    )
    offsets = subtotals.select(
        *keys,
        "_slice",
        coalesce(F.sum("_subtotal").over(offset_window), lit(0)).alias("_open")
    )
    # Repartition by ID, as hashing would send several ranges to one task. The offset row sorts first in its range.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_offsets = stacked([partitioned, offsets]).repartitionById(
        n_partitions, "_slice"
    )
    running_window = Window.partitionBy(*keys, "_slice").orderBy(
        col("_open").isNull(), *order_by
    )
    total = F.sum(coalesce("_open", value_col)).over(
        running_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        with_offsets.withColumn(total_col, total)
        .filter(col("_open").isNull())
        .select(*df.columns, total_col)
    )
