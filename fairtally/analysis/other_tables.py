"""Apply the generic operators behind the campaign rules to a retail ``orders`` table and an ``events`` log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from fairtally.functions.labels import look_up
from fairtally.functions.text import null_if_blank
from fairtally.functions.times import month_start, whole_seconds
from fairtally.operators.bursts import drop_bursts
from fairtally.operators.cooldown import Cooldown
from fairtally.operators.per_key import drop_frequent_keys, top_n_per_key

# Maps each event type to the occurrence number that counts as its monthly milestone.
EVENT_MILESTONES = {"signup": 2, "purchase": 3}


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    reader = spark.read.schema(
        "event_id bigint, user_id bigint, event_type string, ts timestamp_ntz"
    )
    events = reader.parquet(f"{data_dir}/events.parquet").filter(
        col("user_id").isNotNull()
    )
    return events.withColumn("event_time", whole_seconds(col("ts"))).drop("ts")


def order_cooldown_filter(
    spark: SparkSession, data_dir: str, days: int = 100
) -> DataFrame:
    """Keep orders placed at least ``days`` after the customer's last retained order, and count those each blocked."""
    reader = spark.read.schema(
        "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz"
    )
    orders = reader.parquet(f"{data_dir}/orders.parquet").withColumn(
        "o_orderdate", whole_seconds(col("o_orderdate"))
    )
    retained_orders = Cooldown(days, "o_orderdate", "o_orderkey").filter_with_counts(
        orders, ["o_custkey"]
    )
    order_date = col("o_orderdate").cast("date").alias("order_date")
    return retained_orders.select(
        "o_orderkey", "o_custkey", order_date, "gap_days", "n_blocked"
    )


def event_burst_filter(
    spark: SparkSession, data_dir: str, seconds: int = 180
) -> DataFrame:
    """Keep events with no other event from the same user within ``seconds``, and add the gap to the nearest one."""
    return drop_bursts(_events(spark, data_dir), ["user_id"], ["event_time"], seconds)


def event_nth_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's second signup and third purchase per month, with their monthly count of that event type."""
    group_keys = ["user_id", "event_type", "month"]
    events = _events(spark, data_dir).filter(
        col("event_type").isin(*EVENT_MILESTONES) & col("event_time").isNotNull()
    )
    events = events.withColumn("month", month_start(col("event_time")))
    earliest_events = top_n_per_key(
        events, group_keys, ["event_time", "event_id"], max(EVENT_MILESTONES.values())
    )
    milestones = earliest_events.filter(
        col("position") == look_up(col("event_type"), EVENT_MILESTONES)
    )
    with_counts = milestones.join(
        events.groupBy(*group_keys).agg(count("*").alias("n_events")), group_keys
    )
    return with_counts.select(
        *group_keys, "event_id", col("event_time").alias("reached_at"), "n_events"
    )


def event_frequency_cap(
    spark: SparkSession, data_dir: str, limit: int = 8
) -> DataFrame:
    """Keep events whose combination of user and event type occurs at most ``limit`` times."""
    events = (
        _events(spark, data_dir)
        .filter(null_if_blank(col("event_type")).isNotNull())
        .drop("event_time")
    )
    return drop_frequent_keys(events, ["user_id", "event_type"], limit)
