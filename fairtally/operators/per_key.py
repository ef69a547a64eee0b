"""Per-key operators: first row, top N rows, n-th row and frequency filtering.

Each drops a hot key's excess rows before the shuffle, so no single task receives all rows for that key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, struct, xxhash64


def group_for_sorting(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by ``keys`` for a sort-based aggregation, adding ``_key_hash`` as the leading grouping column.

    Spark resolves most sort comparisons on an eight-byte prefix of the first column. Phone numbers and
    bank IDs barely differ in that prefix, but their hashes do.
    """
    return rows.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, plus any ``aggregates`` over all of the key's rows.

    Null keys are grouped like any other value, and nulls sort first in ``order_by``.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    first_row = F.min(struct(*order_by, *other_cols)).alias("_first")
    grouped = group_for_sorting(rows, keys).agg(
        first_row, *[column.alias(name) for name, column in aggregates.items()]
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return each key's first ``n`` rows by ``order_by``, numbered from 1 in ``position``.

    Spark also applies the limit to each input partition, provided ``n`` does not exceed
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default).
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("position", position).filter(col("position") <= n)


def nth_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return each key's ``n``-th row by ``order_by``. Keys with fewer than ``n`` rows are omitted."""
    return (
        top_n_per_key(rows, keys, order_by, n)
        .filter(col("position") == n)
        .drop("position")
    )


def drop_frequent_keys(
    rows: DataFrame, keys: Sequence[str], limit: int, count_as: str = "n_uses"
) -> DataFrame:
    """Drop all rows of any key that occurs more than ``limit`` times.

    ``limit + 1`` rows are enough to detect such a key, so the rest need not be shuffled.
    """
    capped = top_n_per_key(rows, keys, keys, limit + 1)
    counted = capped.withColumn(count_as, count("*").over(Window.partitionBy(*keys)))
    return counted.filter(col(count_as) <= limit).drop("position")
