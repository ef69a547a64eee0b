"""Application deduplication: a customer earns points for a bank's managers at most once per cooldown window.

The two jobs apply the rule differently, and neither result is a subset of the other. Scoring *cascades*: the
ID card pass only sees rows kept by the phone pass. The audit evaluates both keys *independently* over all rows.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.times import on_or_before_end
from fairtally.operators.cooldown import Cooldown, Grain
from fairtally.plans.tasks import (
    CUSTOMER_KEYS,
    with_manager_attribution,
    get_admitted_customer_tasks,
    get_marker_columns,
)
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import materialize

APPLICATION_COLUMNS = (
    "task_id",
    "bank_id",
    "mobile",
    "id_card",
    "applied_at",
    "manager_id",
)


def application_cooldown(config: CampaignConfig) -> Cooldown:
    return Cooldown(config.cooldown_days, "applied_at", "task_id", Grain.CALENDAR)


def is_subject_to_cooldown() -> Column:
    """Return whether an attributed task is eligible and has a manager and a phone number."""
    return (
        col("is_eligible") & col("mobile").isNotNull() & col("manager_id").isNotNull()
    )


def applications(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period | None = None,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return eligible tasks with a manager and a phone number, from the lookback start to the end of ``period``.

    Throughout this module, ``tasks`` is an optional precomputed result of ``build_task_history``.
    """
    period = period or config.since_start
    if tasks is None:
        tasks = with_manager_attribution(
            get_admitted_customer_tasks(
                warehouse, config, on_or_before_end(col("loan_apply_time"), period)
            ),
            warehouse,
        )
    return tasks.filter(
        is_subject_to_cooldown() & on_or_before_end(col("applied_at"), period)
    )


def get_rewarded_applications(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    *extra_cols: str,
    tasks: DataFrame | None = None
) -> DataFrame:
    """Return the period's point-earning applications: ``APPLICATION_COLUMNS``, ``apply_date`` and ``extra_cols``."""
    history = applications(warehouse, config, period, tasks).select(
        *APPLICATION_COLUMNS, *extra_cols, *get_marker_columns(tasks)
    )
    deduplicated = application_cooldown(config).cascade(
        history, CUSTOMER_KEYS.values(), period
    )
    return _filter_to_campaign(deduplicated, config)


def compute_application_verdicts(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return the period's applications with audit verdicts by phone, by ID card and by both (``cooldown_kept``)."""
    history = applications(warehouse, config, period, tasks).select(
        *APPLICATION_COLUMNS
    )
    history = materialize(history) if tasks is None else history
    flagged = application_cooldown(config).flag(history, CUSTOMER_KEYS, period)
    return _filter_to_campaign(flagged, config).withColumn(
        "cooldown_kept", col("mobile_kept") & col("id_card_kept")
    )


def _filter_to_campaign(df: DataFrame, config: CampaignConfig) -> DataFrame:
    with_date = df.withColumn("apply_date", col("applied_at").cast("date"))
    return with_date.filter(col("applied_at") >= config.campaign_start)


def scored_applications(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return all applications that earn points after the per-bank cooldown, applied by phone and then by ID card."""
    rewarded = get_rewarded_applications(
        open_warehouse(spark, source), config, config.since_start, "qr_id"
    )
    return rewarded.select(
        "task_id", "bank_id", "manager_id", "qr_id", "applied_at", "apply_date"
    )


def application_cooldown_flags(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    tasks: DataFrame | None = None,
) -> DataFrame:
    """Return audit verdicts for all campaign applications, with the days since each key's last kept application."""
    return compute_application_verdicts(
        open_warehouse(spark, source), config, config.since_start, tasks
    ).select(
        "task_id",
        "bank_id",
        "manager_id",
        "apply_date",
        "mobile_kept",
        "mobile_gap_days",
        "id_card_kept",
        "id_card_gap_days",
        "cooldown_kept",
    )
