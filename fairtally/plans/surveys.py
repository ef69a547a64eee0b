"""Credit survey rules: one survey counts per customer and cooldown window, subject to duration and completion checks.

The cooldown runs before the quality checks, so a survey that fails them still blocks a later one that would pass. As
with applications, scoring applies the two customer keys sequentially while the audit evaluates them independently.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.times import seconds_between, on_or_before_end
from fairtally.operators.cooldown import Cooldown, Grain
from fairtally.operators.joins import join_summary
from fairtally.plans.completion import compute_finish_rates
from fairtally.plans.tasks import CUSTOMER_KEYS, get_eligible_tasks, get_marker_columns
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import materialize

SURVEY_COLUMNS = (
    "task_id",
    "bank_id",
    "mobile",
    "id_card",
    "finished_at",
    "lead_id",
    "research_apply_id",
    "duration_seconds",
)


def survey_cooldown(config: CampaignConfig) -> Cooldown:
    return Cooldown(config.cooldown_days, "finished_at", "task_id", Grain.ELAPSED)


def finished_in_campaign(
    config: CampaignConfig, started_at: Column, finished_at: Column
) -> Column:
    """Return whether a survey started during the campaign and has finished."""
    return (started_at >= config.campaign_start) & finished_at.isNotNull()


def duration_seconds() -> Column:
    return seconds_between(col("started_at"), col("finished_at"))


def exceeds_min_duration(config: CampaignConfig) -> Column:
    return col("duration_seconds") > config.min_survey_seconds


def meets_min_finish_rate(config: CampaignConfig) -> Column:
    """Return whether ``finish_rate`` exceeds the minimum, or null if the rate is missing."""
    return col("finish_rate") > config.min_finish_rate


def get_finished_surveys(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return eligible tasks whose survey started during the campaign and finished by the end of ``period``.

    Throughout this module, ``tasks`` is an optional precomputed result of ``build_task_history``.
    """

    def is_in_range(start_col: str, finish_col: str) -> Column:
        finished_by_end = on_or_before_end(
            col(finish_col), period or config.since_start
        )
        return (
            finished_in_campaign(config, col(start_col), col(finish_col))
            & finished_by_end
        )

    if tasks is None:
        tasks = get_eligible_tasks(
            warehouse, config, is_in_range("research_apply_time", "research_over_time")
        )
    else:
        tasks = tasks.filter(
            col("is_eligible") & is_in_range("started_at", "finished_at")
        )
    return tasks.withColumn("duration_seconds", duration_seconds())


def surveys(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return the cooldown input: finished surveys that have a phone, with or without managers."""
    finished = get_finished_surveys(warehouse, config, period, tasks)
    return finished.filter(col("mobile").isNotNull()).select(
        *SURVEY_COLUMNS, *get_marker_columns(tasks)
    )


def with_finish_rate(
    df: DataFrame,
    warehouse: Warehouse,
    config: CampaignConfig,
    finish_period: Period | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Add ``finish_rate`` to surveys. If all finished in one period, pass ``finish_period`` to compute only its rates.

    Throughout this module, ``rates`` is an optional precomputed result of ``compute_finish_rates`` for that period.
    """
    rates = (
        compute_finish_rates(warehouse, config, finish_period)
        if rates is None
        else rates
    )
    return join_summary(
        df, rates.select("research_apply_id", "finish_rate"), ["research_apply_id"]
    )


def get_rewarded_surveys(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    tasks: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Return the surveys finished in the period that earn points, with ``SURVEY_COLUMNS`` and ``finish_rate``."""
    history = surveys(warehouse, config, period, tasks)
    candidates = (
        survey_cooldown(config)
        .cascade(history, CUSTOMER_KEYS.values(), period)
        .filter(exceeds_min_duration(config))
    )
    return with_finish_rate(candidates, warehouse, config, period, rates).filter(
        meets_min_finish_rate(config)
    )


def compute_survey_verdicts(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    tasks: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Return the surveys finished in the period with a flag for each audit rule and an overall ``is_valid`` flag."""
    history = surveys(warehouse, config, period, tasks)
    history = materialize(history) if tasks is None else history
    flagged = survey_cooldown(config).flag(history, CUSTOMER_KEYS, period)
    cooldown_kept = col("mobile_kept") & col("id_card_kept")
    rule_flags = {
        "cooldown_kept": cooldown_kept,
        "duration_ok": exceeds_min_duration(config),
        "completion_ok": meets_min_finish_rate(config),
        "is_valid": coalesce(
            cooldown_kept
            & exceeds_min_duration(config)
            & meets_min_finish_rate(config),
            lit(False),
        ),
    }
    return with_finish_rate(flagged, warehouse, config, period, rates).withColumns(
        rule_flags
    )


def scored_surveys(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return all surveys that earn points, applying the cascaded cooldown on finish time, then both quality checks."""
    rewarded = get_rewarded_surveys(open_warehouse(spark, source), config)
    return rewarded.select(
        "task_id",
        "bank_id",
        "lead_id",
        "finished_at",
        "duration_seconds",
        "finish_rate",
    )


def survey_rule_flags(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    tasks: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> DataFrame:
    """Return the audit flags for every campaign survey: both cooldowns, duration and completion."""
    return compute_survey_verdicts(
        open_warehouse(spark, source), config, tasks=tasks, rates=rates
    ).select(
        "task_id",
        "bank_id",
        "lead_id",
        "finished_at",
        "mobile_kept",
        "id_card_kept",
        "cooldown_kept",
        "duration_seconds",
        "duration_ok",
        "finish_rate",
        "completion_ok",
        "is_valid",
    )
