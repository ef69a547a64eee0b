"""Join and union helpers. Joins are structured so that adaptive query execution (AQE) can split skewed keys.

Only the Bloom filters, whose size is fixed, use a broadcast hint. Other joins are broadcast only when Spark
finds that one side is small enough.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, broadcast, coalesce, col, lit, pmod, xxhash64

from fairtally.functions.bitmaps import bit_mask, holds, word_index
from fairtally.workspace import materialize_all

BLOOM_FILTER_BITS = 2**27


def stacked(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)


def symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one input, with ``removed`` true for those only in ``old_df``."""
    signed_df = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*old_df.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .filter(col("_sign") != 0)
    )
    return diff_df.withColumn("removed", col("_sign") < 0).drop("_sign")


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, using null-safe equality.

    Spark splits a skewed join only if both sides come straight from a shuffle. A plain join would
    reuse the partitioning of the aggregate and leave the hot key in one task; a null-safe join
    partitions differently, which forces a reshuffle of the summary (the small side).
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        summary_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def left_join_salting_nulls(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str
) -> DataFrame:
    """Left join on a ``key`` that is often null, salting null keys with ``spread`` to avoid skew.

    ``spread`` is a high-cardinality column of the same type as the key.
    """
    join_condition = (coalesce(key, spread) == col("_looked_up")) & col(key).isNotNull()
    return df.join(
        lookup_df.withColumnRenamed(key, "_looked_up"), join_condition, "left"
    ).drop("_looked_up")


def _build_key_bitmap(keys_df: DataFrame, key: str) -> tuple[DataFrame, Column] | None:
    """Return a bitmap of the keys in ``keys_df`` and its join condition, or None if broadcasts are disabled."""
    if keys_df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return None
    bit_index, (word_col, bits_col) = pmod(xxhash64(key), lit(BLOOM_FILTER_BITS)), (
        f"_{part}_of_{key}" for part in ("word", "bits")
    )
    words_df = keys_df.groupBy(word_index(bit_index).alias(word_col)).agg(
        bit_or(bit_mask(bit_index)).alias(bits_col)
    )
    return broadcast(words_df), (word_index(bit_index) == col(word_col)) & holds(
        col(bits_col), bit_index
    )


def build_bloom_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter that passes every row whose ``key`` occurs in ``keys_df``, without shuffling its input.

    The keys are hashed into a bitmap of ``BLOOM_FILTER_BITS`` bits. The false positive rate grows with the key
    count, to about 1% at a million keys. The false positives are the same for every filtered table. If
    broadcasts are disabled in the session, every row passes.
    """
    bitmap = _build_key_bitmap(keys_df, key)
    return lambda df: df.join(*bitmap, "left_semi") if bitmap else df


def bloom_filter_any(df: DataFrame, dfs_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Return the rows of ``df`` that pass at least one Bloom filter, in a single scan.

    ``dfs_by_key`` maps each key column to the DataFrame that its filter is built from.
    """
    bitmaps = [_build_key_bitmap(keys_df, key) for key, keys_df in dfs_by_key.items()]
    if not all(bitmaps):
        return df
    joined_df = reduce(lambda acc, bitmap: acc.join(*bitmap, "left"), bitmaps, df)
    return joined_df.dropna(
        "all", subset=[words_df.columns[0] for words_df, _ in bitmaps]
    ).select(*df.columns)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass the Bloom filter and rows whose ``key`` is definitely not in ``keys_df``."""
    bitmap = _build_key_bitmap(keys_df, key)
    return (
        (df.join(*bitmap, "left_semi"), df.join(*bitmap, "left_anti"))
        if bitmap
        else (df, df.limit(0))
    )


def join_skewed_details(
    summary_df: DataFrame, details_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``summary_df`` to ``details_df``, which may be heavily skewed on the join keys.

    AQE cannot split the right side of a left join, so this unions an inner join, which it can split,
    with the unmatched summary rows.
    """
    summary_df, details_df = materialize_all(summary_df, details_df)
    unmatched_df = summary_df.join(
        details_df.select(*keys).distinct(), list(keys), "left_anti"
    )
    return details_df.join(summary_df, list(keys)).unionByName(
        unmatched_df, allowMissingColumns=True
    )
