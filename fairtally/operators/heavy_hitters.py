"""Heavy hitters: find values with a large share of their group without counting every rare value."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

_COUNTERS_PER_HIT = 20


def heavy_hitters(
    df: DataFrame, group_col: str, value_col: str, weight_col: str, min_share: float
) -> DataFrame:
    """Return the values that have at least ``min_share`` of their group's total weight, with ``n`` and ``n_total``.

    The first pass sums the weights into a fixed number of hashed counters, as in a count-min sketch. A
    heavy value makes its counter heavy, and a group has at most ``1 / min_share`` heavy counters, which
    bounds the broadcast size; the number of groups must be small and fixed. The second pass counts only the
    values in those counters, about 5% of all values at worst. There are no false negatives and counts are exact.
    """
    n_counters = int(_COUNTERS_PER_HIT / min_share)
    is_heavy = col("n") / col("n_total") >= min_share
    hashed_df = df.withColumn("_counter", pmod(xxhash64(value_col), lit(n_counters)))
    counters = hashed_df.groupBy(group_col, "_counter").agg(
        F.sum(weight_col).alias("n")
    )
    heavy_counters = (
        counters.withColumn("n_total", F.sum("n").over(Window.partitionBy(group_col)))
        .filter(is_heavy)
        .drop("n")
    )
    candidates = hashed_df.join(broadcast(heavy_counters), [group_col, "_counter"])
    return (
        candidates.groupBy(group_col, value_col, "n_total")
        .agg(F.sum(weight_col).alias("n"))
        .filter(is_heavy)
    )
