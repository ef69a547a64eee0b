"""A forward as-of join that uses a union and window functions to avoid a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, last, struct, when, xxhash64

from fairtally.operators.per_key import first_per_key


def with_next_event(
    probes: DataFrame,
    probe_time: str,
    events: DataFrame,
    event_order: Sequence[str],
    keys: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add the first event with the same key at or after each probe's time, as the struct ``output_col``, or null.

    ``event_order`` starts with the event time column, in whole seconds. A null key or time never matches.

    Probes and events are unioned into one timeline and scanned in descending time order: first within each
    day, where a key has at most one event per second, then across days, where it has one event per day.
    A key may therefore have any number of events, but is expected to have few probes.
    """
    event_time, *tie_breakers = event_order
    deduped_events = first_per_key(
        events.dropna(subset=[*keys, event_time]), [*keys, event_time], tie_breakers
    )
    payload_cols = [column for column in events.columns if column not in keys]
    timeline = deduped_events.select(
        *keys, col(event_time).alias("_at"), struct(*payload_cols).alias(output_col)
    )

    # Salt probes that have a null key or time with a row hash, so they do not all land in one partition.
    is_unmatchable = greatest(*[col(column).isNull() for column in (*keys, probe_time)])
    salt = when(is_unmatchable, xxhash64(*probes.columns)).alias("_spread")
    salted_probes = probes.select(
        *keys,
        col(probe_time).alias("_at"),
        struct(*probes.columns).alias("_probe"),
        salt
    )
    timeline = timeline.unionByName(salted_probes, allowMissingColumns=True)
    timeline = timeline.withColumns(
        {"_day": col("_at").cast("date"), "_asks": col("_probe").isNotNull()}
    )

    def backfill_event(*partition_cols: str) -> Column:
        window = Window.partitionBy(*keys, "_spread", *partition_cols).orderBy(
            desc("_at"), "_asks"
        )
        return last(output_col, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    first_event_time = F.min(col(output_col)[event_time]).over(
        Window.partitionBy(*keys, "_spread", "_day")
    )
    by_day = timeline.withColumn(
        "_opens_day", col("_at") == first_event_time
    ).withColumn(output_col, backfill_event("_day"))
    across_days = by_day.filter(col("_asks") | col("_opens_day")).withColumn(
        output_col, backfill_event()
    )
    return across_days.filter("_asks").select("_probe.*", output_col)
