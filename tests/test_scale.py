"""Scalability tests for query plans on a large cluster, with a hot key that holds a third of all rows."""

import re

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, degrees, explode, expr, lit, rand, when

from fairtally.config import WEEKLY
from fairtally.operators.as_of import with_next_event
from fairtally.operators.bursts import drop_bursts, merge_runs, build_partial_runs
from fairtally.operators.cooldown import Cooldown, Grain, sweep_cooldowns
from fairtally.operators.joins import (
    join_skewed_details,
    join_summary,
    left_join_salting_nulls,
)
from fairtally.operators.nearby import EARTH_RADIUS_METRES, count_nearby
from fairtally.operators.per_key import first_per_key, drop_frequent_keys, nth_per_key
from fairtally.operators.ranking import with_high_cardinality_rank, with_running_total
from fairtally.plans.audits import filing_audit
from fairtally.plans.completion import compute_finish_rates, survey_completion
from fairtally.plans.leaderboards import bank_ranking
from fairtally.plans.scores import daily_scores, daily_scores_monthly
from fairtally.plans.tasks import eligible_tasks
from fairtally.sources.warehouse import ParquetFolder
from fairtally.workspace import materialize
from tests.support import spark_settings, collect_task_metrics

N_ROWS, N_PARTITIONS = 90_000, 24
KEY, ORDER = ["key"], ["at", "id"]
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(N_PARTITIONS),
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
# Lower the AQE thresholds so that skew handling triggers on test-sized data.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_final_plan(df: DataFrame):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().executedPlan()


def get_shuffle_stages(plan) -> list:
    """Return the shuffle stages of an executed plan."""
    if plan.nodeName().endswith("QueryStage"):
        return [plan] * (plan.nodeName() == "ShuffleQueryStage") + get_shuffle_stages(
            plan.plan()
        )
    children = plan.children()
    return [
        stage
        for index in range(children.size())
        for stage in get_shuffle_stages(children.apply(index))
    ]


def count_rows_per_task(plan) -> list[int]:
    """Return the number of rows each task received, across all shuffles of an executed plan."""
    return [
        partition.size()
        for stage in get_shuffle_stages(plan)
        for partition in stage.execute().toJavaRDD().glom().collect()
    ]


@pytest.fixture(params=[0, 7], ids=["in one second", "over a week"])
def skewed(request, spark) -> DataFrame:
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    event_time = lit("2019-12-16").cast("timestamp_ntz") + (
        col("id") * request.param
    ).cast("interval second")
    return spark.range(N_ROWS, numPartitions=6).select(
        "id", key.alias("key"), event_time.alias("at")
    )


REDUCING_OPERATORS = {
    "first": lambda df: first_per_key(df, KEY, ORDER),
    "nth": lambda df: nth_per_key(df, KEY, ORDER, 9),
    "cap": lambda df: drop_frequent_keys(df, KEY, 8),
    "bursts": lambda df: drop_bursts(df, KEY, ORDER, 180),
    "runs": lambda df: merge_runs(build_partial_runs(df, KEY, ORDER, 180), KEY, 180),
    "calendar cooldown": lambda df: Cooldown(2, "at", "id", Grain.CALENDAR).filter(
        df, KEY
    ),
    "elapsed cooldown": lambda df: Cooldown(2, "at", "id", Grain.ELAPSED).filter(
        df, KEY
    ),
    "sweep": lambda df: sweep_cooldowns(
        df.withColumn("days", lit([1, 2])), KEY, "at", "id", "days"
    ),
    "running total": lambda df: with_running_total(df, KEY, ORDER, "id", "total"),
    "fine rank": lambda df: with_high_cardinality_rank(df, "id", "rank"),
    "null lookup": lambda df: left_join_salting_nulls(
        df.replace(0, None, "key"), df.selectExpr("id key"), "key", "id"
    ),
    "next event": lambda df: with_next_event(
        df.where("id < 30"), "at", df, ORDER, KEY, "next"
    ),
}
JOINING_OPERATORS = {
    "summary": lambda df: join_summary(df, df.groupBy("key").count(), KEY),
    "flags": lambda df: Cooldown(2, "at", "id").flag(df, {"key": KEY}),
    "drill-down": lambda df: join_skewed_details(df.groupBy("key").count(), df, KEY),
}


@pytest.mark.parametrize("operator", REDUCING_OPERATORS)
def test_each_task_receives_less_than_half_of_hot_key_rows(spark, skewed, operator):
    with spark_settings(spark, NO_BROADCAST_CONF):
        assert (
            max(
                count_rows_per_task(
                    get_final_plan(REDUCING_OPERATORS[operator](skewed))
                )
            )
            < N_ROWS / 6
        )


def test_count_rows_per_task_detects_skewed_partition(spark, skewed):
    with spark_settings(spark, NO_BROADCAST_CONF):
        assert (
            max(count_rows_per_task(get_final_plan(skewed.repartition("key"))))
            >= N_ROWS / 3
        )


@pytest.mark.parametrize("operator", JOINING_OPERATORS)
def test_join_on_hot_key_uses_skew_join(spark, skewed, operator):
    with spark_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        assert (
            "skew=true"
            in get_final_plan(JOINING_OPERATORS[operator](skewed)).toString()
        )


def test_bank_applicant_and_qr_code_lookups_use_skew_joins(spark, data_dir):
    warehouse = ParquetFolder(spark, data_dir / "sf0.1")
    hot_key_row = (
        warehouse["loan_tasks"]
        .join(
            eligible_tasks(spark, warehouse)
            .dropna()
            .select(col("task_id").alias("id")),
            "id",
        )
        .first()
    )
    skewed_keys = {
        name: when(col("id") % 3 == 0, hot_key_row[name]).otherwise(col(name))
        for name in ("bank_id", "customer_id", "qrcode")
    }
    tasks = warehouse["loan_tasks"].withColumns(skewed_keys).repartition(6).checkpoint()
    with spark_settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        plan = get_final_plan(
            eligible_tasks(spark, warehouse.replacing(loan_tasks=tasks))
        )
    assert plan.toString().count("skew=true") == 3


def generate_hot_key_points(spark, n_points: int, side_metres: float) -> DataFrame:
    """Generate random points for a single key within a square on the equator. Each label is used three times."""
    coordinates = (
        degrees(rand(seed) * side_metres / EARTH_RADIUS_METRES) for seed in (1, 2)
    )
    points = spark.range(n_points, numPartitions=6).select(
        lit(0), *coordinates, expr("string(id DIV 3)")
    )
    return materialize(points.toDF("key", "longitude", "latitude", "label"))


def test_dense_points_within_radius_are_counted_from_partial_aggregates(spark):
    points = generate_hot_key_points(spark, 99_999, 14)
    counts = []

    def collect_counts() -> None:
        counts.extend(
            count_nearby(points, points, KEY, "label", 20)
            .groupBy("n_nearby", "n_labels")
            .count()
            .collect()
        )

    assert collect_task_metrics(spark, collect_counts)["shuffled"] < 100 * 99_999
    assert counts == [(99_999, 33_333, 99_999)]


def test_sparse_points_are_not_shuffled_to_cells_without_a_centre(spark):
    points = generate_hot_key_points(spark, 30_000, 1_000_000)
    counts = []
    centres = materialize(points.limit(100))

    def collect_counts() -> None:
        counts.extend(
            count_nearby(centres, points, KEY, "label", 20)
            .select("n_nearby", "n_labels")
            .collect()
        )

    assert collect_task_metrics(spark, collect_counts)["shuffled"] < 2 * 30_000
    assert counts == [(1, 1)] * 100


def test_dense_points_across_radius_boundary_get_exact_counts_with_balanced_tasks(
    spark,
):
    points = generate_hot_key_points(spark, 100_000, 30)
    with spark_settings(spark, NO_BROADCAST_CONF):
        counts_df = count_nearby(points, points, KEY, "label", 20)
        stages = get_shuffle_stages(get_final_plan(counts_df))
    (repartition_stage,) = (
        stage
        for stage in stages
        if "REPARTITION_BY_NUM" in stage.plan().simpleString(99)
    )
    bytes_per_task = list(repartition_stage.mapStats().get().bytesByPartitionId())
    assert max(bytes_per_task) < 2 * sum(bytes_per_task) / N_PARTITIONS

    table = points.toArrow()
    actual = counts_df.toArrow().to_pylist()
    positions = (
        np.radians([table["longitude"], table["latitude"]]).T * EARTH_RADIUS_METRES
    )
    for row in actual[::500]:
        is_nearby = (
            np.hypot(
                *(
                    positions
                    - np.radians([row["longitude"], row["latitude"]])
                    * EARTH_RADIUS_METRES
                ).T
            )
            <= 20
        )
        assert (row["n_nearby"], row["n_labels"]) == (
            is_nearby.sum(),
            len(table["label"].filter(is_nearby).unique()),
        )
    assert len(actual) == len(positions)


def test_answers_are_deduplicated_before_shuffle(spark, sample):
    warehouse = ParquetFolder(spark, sample)
    duplicated_df = (
        warehouse["survey_answers"]
        .withColumn("copy", explode(lit(list(range(20)))))
        .drop("copy")
    )
    baseline_count, duplicated_count = (
        sum(count_rows_per_task(get_final_plan(survey_completion(spark, source))))
        for source in (warehouse, warehouse.replacing(survey_answers=duplicated_df))
    )
    assert baseline_count == duplicated_count


def test_weekly_finish_rates_shuffle_less_than_full_campaign(spark, sample):
    warehouse = ParquetFolder(spark, sample)
    week_metrics, campaign_metrics = (
        collect_task_metrics(
            spark, compute_finish_rates(warehouse, WEEKLY, period).collect
        )
        for period in (WEEKLY.period, None)
    )
    assert week_metrics["shuffled"] < campaign_metrics["shuffled"] / 3


def test_filing_audit_scans_once_per_rule_and_joins_first_filings_once(spark, sample):
    with spark_settings(spark, NO_BROADCAST_CONF):
        plan = (
            filing_audit(spark, sample)._jdf.queryExecution().executedPlan().toString()
        )
    assert len(re.findall(r"FileScan parquet \[[^]]*c_date", plan)) == 2
    assert len(re.findall(r"Join \[filing_id", plan)) == 1


@pytest.mark.parametrize("report", [daily_scores_monthly, filing_audit, bank_ranking])
def test_plans_avoid_python_udfs_forced_broadcasts_and_single_partitions(
    spark, sample, report
):
    with spark_settings(spark, NO_BROADCAST_CONF):
        plan = report(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|Broadcast|SinglePartition", plan
    )


def test_scans_push_down_filters_and_prune_unused_columns(spark, sample):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        plan = (
            daily_scores(spark, sample)._jdf.queryExecution().executedPlan().toString()
        )
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", plan))
    for condition in (
        "EqualTo(m_state,5)",
        "LessThan(loan_apply_time",
        "EqualTo(data_source,0)",
        "LessThan(c_date",
    ):
        assert condition in pushed_filters
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search("longitude|customer_name|rec_amount|dot_id", read_schemas)
