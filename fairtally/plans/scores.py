"""Convert rewarded records to credits and aggregate them into daily points per manager."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fairtally.config import MONTHLY, WEEKLY, CampaignConfig, Mode, Period
from fairtally.functions.labels import look_up
from fairtally.functions.text import spelled_id
from fairtally.functions.times import during
from fairtally.operators.joins import stacked
from fairtally.operators.ranking import with_running_total
from fairtally.plans.applications import get_rewarded_applications
from fairtally.plans.completion import ANSWER_TABLES
from fairtally.plans.directory import get_eligible_managers
from fairtally.plans.filings import get_rewarded_filings
from fairtally.plans.milestones import MILESTONE_COLUMNS, find_reached_milestones
from fairtally.plans.surveys import get_rewarded_surveys
from fairtally.plans.tasks import TASK_TABLES
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import run_concurrently, materialize_all

SCORING_TABLES = (
    *TASK_TABLES,
    *ANSWER_TABLES,
    "exemptions",
    "survey_questions",
    "filings",
    "managers",
)


@dataclass(frozen=True)
class RewardedRecords:
    """The filings, applications and surveys that passed the scoring rules."""

    filings: DataFrame
    applications: DataFrame
    surveys: DataFrame

    @classmethod
    def during(
        cls,
        warehouse: Warehouse,
        config: CampaignConfig,
        period: Period,
        tasks: DataFrame | None = None,
        survey_tasks: DataFrame | None = None,
        rates: DataFrame | None = None,
    ) -> RewardedRecords:
        """Build the records needed to score ``period``. Monthly milestones need applications from the first of the month.

        ``tasks`` and ``rates`` are optional precomputed results of ``build_task_history`` and ``compute_finish_rates``.
        If given, ``survey_tasks`` replaces ``tasks`` for surveys and does not need manager attribution.
        """
        survey_tasks = tasks if survey_tasks is None else survey_tasks
        if config.mode is Mode.MONTHLY:
            application_period, extra_cols = (
                Period(period.start.replace(day=1), period.end),
                MILESTONE_COLUMNS,
            )
        else:
            application_period, extra_cols = period, ()
        # These three query plans are lazy, but slow enough to construct that it is worth doing concurrently.
        plan_builders = [
            lambda: get_rewarded_filings(warehouse, config, period),
            lambda: get_rewarded_applications(
                warehouse, config, application_period, *extra_cols, tasks=tasks
            ),
            lambda: get_rewarded_surveys(
                warehouse, config, period, survey_tasks, rates
            ),
        ]
        return cls(*run_concurrently(warehouse.spark, plan_builders))

    def materialized(self) -> RewardedRecords:
        """Return a materialized copy of the records for reuse across reports."""
        return RewardedRecords(
            *materialize_all(self.filings, self.applications, self.surveys)
        )


def _to_credit_rows(
    df: DataFrame, activity: Column, id_col: str, manager_id: Column, time_col: str
) -> DataFrame:
    return df.select(
        activity.alias("activity"),
        col(id_col).alias("record_id"),
        manager_id.alias("manager_id"),
        col(time_col).cast("date").alias("day"),
    )


def compute_earned_credits(
    rewarded: RewardedRecords,
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
) -> DataFrame:
    """Return one row per credit in the period, with ``activity``, ``record_id``, ``manager_id`` and ``day``."""
    credit_dfs = [
        _to_credit_rows(
            rewarded.filings,
            lit("filing"),
            "filing_id",
            spelled_id(col("c_user")),
            "created_at",
        ),
        _to_credit_rows(
            rewarded.applications,
            lit("application"),
            "task_id",
            col("manager_id"),
            "applied_at",
        ),
        _to_credit_rows(
            rewarded.surveys, lit("survey"), "task_id", col("lead_id"), "finished_at"
        ),
    ]
    if config.mode is Mode.MONTHLY:
        milestones = find_reached_milestones(rewarded.applications, warehouse, config)
        credit_dfs.append(
            _to_credit_rows(
                milestones, col("kind"), "task_id", col("manager_id"), "reached_on"
            )
        )
    return stacked(credit_dfs).filter(during(col("day"), period))


def points_from_counts(config: CampaignConfig) -> Column:
    """Return the weighted sum of the count columns, each named with the plural of its activity."""
    return sum(
        col(f"{activity}s") * config.points.of(activity)
        for activity in config.activities
    )


def compute_daily_scores(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    rewarded: RewardedRecords | None = None,
) -> DataFrame:
    """Compute ``daily_scores`` for any period, reusing precomputed ``rewarded`` records if given."""
    credits = compute_earned_credits(
        rewarded or RewardedRecords.during(warehouse, config, period),
        warehouse,
        config,
        period,
    )
    counts = {
        f"{activity}s": count_if(col("activity") == activity)
        for activity in config.activities
    }
    daily_counts = credits.groupBy("manager_id", "day").agg(
        *[count.alias(name) for name, count in counts.items()]
    )
    return daily_counts.join(
        get_eligible_managers(warehouse, config), "manager_id"
    ).select(
        "day",
        "manager_id",
        "bank_id",
        "bank_name",
        "account",
        "manager_name",
        points_from_counts(config).alias("points"),
        *counts,
    )


def daily_scores(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return each eligible manager's daily points and credits for the period, omitting days with no credits."""
    return compute_daily_scores(open_warehouse(spark, source), config, config.period)


def daily_scores_monthly(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return ``daily_scores`` with channel and referral milestones included."""
    return daily_scores(spark, source, config.in_mode(Mode.MONTHLY))


def points_ledger(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return every credit since the campaign start with its manager's running balance, as an audit trail for disputes."""
    warehouse = open_warehouse(spark, source)
    period = config.since_start
    credits = compute_earned_credits(
        RewardedRecords.during(warehouse, config, period), warehouse, config, period
    )
    points = look_up(
        col("activity"),
        {activity: config.points.of(activity) for activity in config.activities},
    )
    entries = credits.join(
        get_eligible_managers(warehouse, config), "manager_id"
    ).select(
        "activity", "record_id", "manager_id", "bank_id", "day", points.alias("points")
    )
    return with_running_total(
        entries, ["manager_id"], ["day", "activity", "record_id"], "points", "balance"
    )
