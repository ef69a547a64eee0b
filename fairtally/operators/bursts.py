"""Burst detection: consecutive rows of one key that are at most a given number of seconds apart.

Each day is split into time buckets narrow enough that any two rows in a bucket belong to the same burst.
A bucket is then fully described by its row count and its first and last time, and only these aggregates are
sorted per key. At 180 seconds, a key has at most 478 buckets per day, regardless of its row count.

In every function, ``order_by`` is the time column, in whole seconds, followed by tie-breakers.
Rows with a null key or time are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    count,
    count_if,
    lag,
    lead,
    least,
    struct,
)

from fairtally.functions.times import SECONDS_PER_DAY, second_number, seconds_between
from fairtally.operators.per_key import first_per_key


def _with_time_bucket(
    df: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Add the first second of each row's time bucket as ``_cell``."""
    if gap_seconds < 0:
        raise ValueError("a burst limit cannot be negative")
    second = second_number(col(time_col))
    return df.dropna(subset=[*keys, time_col]).withColumn(
        "_cell", second - second % SECONDS_PER_DAY % (gap_seconds + 1)
    )


def _aggregate_time_buckets(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Return each bucket's row count (``_size``), seconds spanned (``_span``) and first row's ``order_by`` columns.

    Other columns come from an arbitrary row. Each is aggregated separately so that Spark can prune unused ones.
    """
    second = second_number(col(order_by[0]))
    # Group by the bucket first: it is the most selective key, which speeds up the sort for the aggregate.
    buckets = (
        _with_time_bucket(df, keys, order_by[0], gap_seconds)
        .groupBy("_cell", *keys)
        .agg(
            F.min(struct(*order_by)).alias("_first"),
            count("*").alias("_size"),
            F.max(second - col("_cell")).alias("_reach"),
            *[
                any_value(name).alias(name)
                for name in df.columns
                if name not in (*keys, *order_by)
            ],
        )
    )
    return buckets.select("*", "_first.*").withColumn(
        "_span", col("_cell") + col("_reach") - second
    )


def with_neighbour_gaps(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Add the seconds since the key's previous row (``gap_before``) and until its next one (``gap_after``).

    ``next_row`` holds the next row's ``order_by`` columns. A row that has a neighbour within ``gap_seconds``
    on the same day may be omitted from the result; all other rows are returned.
    """
    timestamp = col(order_by[0])
    second = second_number(timestamp)
    window = Window.partitionBy(*keys).orderBy(timestamp)
    gaps = {
        "gap_before": second
        - second_number(lag(timestamp).over(window))
        - lag("_span").over(window),
        "gap_after": second_number(lead(timestamp).over(window)) - second,
        "next_row": lead(struct(*order_by)).over(window),
    }
    buckets = _aggregate_time_buckets(df, keys, order_by, gap_seconds).withColumns(gaps)
    return buckets.filter(col("_size") == 1).select(*df.columns, *gaps)


def drop_bursts(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Drop every row that is within ``gap_seconds`` of another row with the same key, including a burst's first.

    Adds ``nearest_gap_seconds``, which is null for a key's only row.
    """
    nearest_gap = least("gap_before", "gap_after")
    isolated_df = with_neighbour_gaps(df, keys, order_by, gap_seconds).filter(
        nearest_gap.isNull() | (nearest_gap > gap_seconds)
    )
    return isolated_df.select(*df.columns, nearest_gap.alias("nearest_gap_seconds"))


def build_partial_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Build one partial run per key and time bucket, as input for ``merge_runs``.

    Each has ``started_at``, ``ended_at``, ``n_rows`` and the first row's tie-breakers.
    """
    time_col, *tie_breakers = order_by
    bucketed_df = _with_time_bucket(
        df.select(*keys, *order_by), keys, time_col, gap_seconds
    )
    partial_runs = first_per_key(
        bucketed_df, [*keys, "_cell"], order_by, _size=count("*"), _last=F.max(time_col)
    )
    partial_runs = partial_runs.withColumnsRenamed(
        {time_col: "started_at", "_last": "ended_at", "_size": "n_rows"}
    )
    return partial_runs.select(*keys, "started_at", "ended_at", "n_rows", *tie_breakers)


def merge_runs(
    partial_runs: DataFrame, keys: Sequence[str], gap_seconds: int, **aggregates: Column
) -> DataFrame:
    """Merge partial runs that overlap or are within ``gap_seconds`` of each other into maximal runs."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_runs.withColumn(
        "_breaks", seconds_between(previous_end, col("started_at")) > gap_seconds
    )
    numbered_df = flagged_df.withColumn("_run", count_if("_breaks").over(window))
    runs = numbered_df.groupBy(*keys, "_run").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("n_rows").alias("n_rows"),
        *[column.alias(name) for name, column in aggregates.items()],
    )
    return runs.drop("_run")
