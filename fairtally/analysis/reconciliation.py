"""Reconciliation reports that explain differences between the audit, scores, leaderboard and detail reports."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.text import spelled_id
from fairtally.functions.times import week_end
from fairtally.operators.cooldown import IS_SINGLETON, mark_singletons
from fairtally.operators.joins import join_summary, stacked
from fairtally.plans.applications import (
    application_cooldown_flags,
    get_rewarded_applications,
)
from fairtally.plans.completion import compute_finish_rates
from fairtally.plans.details import (
    build_application_details,
    build_filing_details,
    build_survey_details,
)
from fairtally.plans.directory import IDENTITY_COLUMNS
from fairtally.plans.filings import filing_rule_flags
from fairtally.plans.leaderboards import compute_roster_totals
from fairtally.plans.scores import RewardedRecords, compute_daily_scores
from fairtally.plans.surveys import survey_rule_flags
from fairtally.plans.tasks import (
    CUSTOMER_KEYS,
    with_manager_attribution,
    get_eligible_tasks,
)
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import run_concurrently, materialize, materialize_all


def _build_audit_flags(
    warehouse: Warehouse,
    config: CampaignConfig,
    tasks: DataFrame | None = None,
    survey_tasks: DataFrame | None = None,
    rates: DataFrame | None = None,
) -> list[DataFrame]:
    """Return the audit flags for the campaign's filings, applications and surveys, in that order.

    Accepts the same optional precomputed DataFrames as ``RewardedRecords.during``.
    """
    builders = (
        filing_rule_flags,
        partial(application_cooldown_flags, tasks=tasks),
        partial(survey_rule_flags, tasks=survey_tasks, rates=rates),
    )
    return run_concurrently(
        warehouse.spark,
        [partial(build, warehouse.spark, warehouse, config) for build in builders],
    )


def _count_rejections(
    flags: DataFrame, activity: str, time_col: str, failures: Mapping[str, Column]
) -> DataFrame:
    n_failures = sum(failed.cast("int") for failed in failures.values())
    rule_aggs = [
        struct(
            lit(rule).alias("rule"),
            count_if(failed).alias("n_failed"),
            count_if(failed & (n_failures == 1)).alias("n_failed_only"),
        )
        for rule, failed in failures.items()
    ]
    weekly = flags.groupBy(week_end(col(time_col)).alias("period_end")).agg(
        count("*").alias("n_audited"),
        count_if(n_failures == 0).alias("n_valid"),
        array(*rule_aggs).alias("rules"),
    )
    return weekly.select(
        lit(activity).alias("activity"),
        "period_end",
        "n_audited",
        "n_valid",
        inline("rules"),
    )


def rejection_summary(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Count, per week and audit rule, the records that fail the rule and those that fail only that rule."""
    filings, applications, surveys = _build_audit_flags(
        open_warehouse(spark, source), config
    )
    filing_failures = {
        "first": ~col("is_first"),
        "spacing": col("spacing_ok").eqNullSafe(False),
        "season": col("season_rejected"),
        "address": ~col("address_ok"),
    }
    cooldown_failures = {
        "mobile_cooldown": ~col("mobile_kept"),
        "id_card_cooldown": ~col("id_card_kept"),
    }
    quality_failures = {
        "duration": ~col("duration_ok"),
        "completion": ~col("completion_ok").eqNullSafe(True),
    }
    summaries = [
        _count_rejections(filings, "filing", "created_at", filing_failures),
        _count_rejections(applications, "application", "apply_date", cooldown_failures),
        _count_rejections(
            surveys, "survey", "finished_at", cooldown_failures | quality_failures
        ),
    ]
    return stacked(summaries).select(
        "activity",
        "period_end",
        "rule",
        "n_audited",
        "n_valid",
        "n_failed",
        "n_failed_only",
    )


def _find_mismatches(
    activity: str,
    audited: DataFrame,
    valid_col: str,
    scored: DataFrame,
    id_col: str,
    time_col: str,
) -> DataFrame:
    keys = [col(id_col).alias("record_id"), col(time_col).cast("date").alias("day")]
    audit_side = audited.select(
        *keys, when(col(valid_col), "valid").otherwise("invalid").alias("audit_verdict")
    )
    joined = audit_side.join(
        scored.select(*keys, lit(True).alias("scored")), ["record_id", "day"], "full"
    )
    joined = joined.fillna({"audit_verdict": "absent", "scored": False})
    return joined.filter((col("audit_verdict") == "valid") != col("scored")).select(
        lit(activity).alias("activity"), "*"
    )


def _find_mismatch_candidates(
    warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    """Materialize the eligible tasks on which audit and scoring can disagree, plus any tasks that can block them.

    Audit and scoring combine the cooldowns differently. This cannot affect customers with a single task, or whose
    phone and ID card only ever appear together. They also differ on irregular tasks: those with a null or duplicate
    id, and those finished before the campaign start, which only the audit evaluates.
    """
    key_cols = (
        "task_id",
        "task_manager_id",
        "lead_id",
        "qr_id",
        "research_apply_id",
        *IDENTITY_COLUMNS,
    )
    time_cols = ("applied_at", "started_at", "finished_at")
    tasks = materialize(
        get_eligible_tasks(warehouse, config).select(
            *key_cols, *time_cols, "is_eligible"
        )
    )
    pre_campaign = col("finished_at") < config.campaign_start
    invalid_id = count("task_id").over(Window.partitionBy("task_id")) != 1
    marked = mark_singletons(tasks, CUSTOMER_KEYS.values(), "task_id").withColumn(
        "irregular", pre_campaign | invalid_id
    )
    candidates = materialize(
        marked.filter(~col(IS_SINGLETON) | pre_campaign).drop(IS_SINGLETON)
    )

    customer_aggs = (
        F.min("task_id").alias("task_id"),
        bool_or("irregular").alias("irregular"),
    )
    customers = mark_singletons(
        candidates.groupBy(*IDENTITY_COLUMNS).agg(*customer_aggs),
        CUSTOMER_KEYS.values(),
        "task_id",
    )
    candidate_keys = customers.filter(~col(IS_SINGLETON) | col("irregular")).select(
        *IDENTITY_COLUMNS
    )
    return materialize(
        join_summary(
            candidates.drop("irregular"), candidate_keys, IDENTITY_COLUMNS, "left_semi"
        )
    )


def audit_scoring_disagreement(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the records accepted by either the audit or the scoring, but not both."""
    warehouse = open_warehouse(spark, source)
    tasks = _find_mismatch_candidates(warehouse, config)
    rates = compute_finish_rates(warehouse, config, wanted=tasks).select(
        "research_apply_id", "finish_rate"
    )
    attributed_tasks, rates = materialize_all(
        with_manager_attribution(tasks, warehouse), rates
    )
    filings, applications, surveys = _build_audit_flags(
        warehouse, config, attributed_tasks, tasks, rates
    )
    rewarded = RewardedRecords.during(
        warehouse, config, config.since_start, attributed_tasks, tasks, rates
    )
    mismatches = [
        _find_mismatches(
            "filing", filings, "is_valid", rewarded.filings, "filing_id", "created_at"
        ),
        _find_mismatches(
            "application",
            applications,
            "cooldown_kept",
            rewarded.applications,
            "task_id",
            "apply_date",
        ),
        _find_mismatches(
            "survey", surveys, "is_valid", rewarded.surveys, "task_id", "finished_at"
        ),
    ]
    return stacked(mismatches)


def score_detail_reconciliation(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Compare the period's counts across the daily scores, leaderboard and detail reports, per bank and activity."""
    warehouse = open_warehouse(spark, source)
    rewarded = RewardedRecords.during(warehouse, config, config.period).materialized()
    scores = materialize(
        compute_daily_scores(warehouse, config, config.period, rewarded)
    )
    details = {
        "filing": build_filing_details(rewarded.filings, warehouse, config),
        "application": build_application_details(warehouse, config, config.period),
        "survey": build_survey_details(rewarded.surveys, warehouse, config),
    }
    activity_cols = [col(f"{activity}s").alias(activity) for activity in details]
    source_counts = [
        scores.unpivot("bank_name", activity_cols, "activity", "n_scored"),
        compute_roster_totals(scores, warehouse["roster"]).unpivot(
            "bank_name", activity_cols, "activity", "n_ranked"
        ),
    ]
    for activity, df in details.items():
        source_counts.append(
            df.select(
                "bank_name", lit(activity).alias("activity"), lit(1).alias("n_detail")
            )
        )

    count_cols = ("n_scored", "n_ranked", "n_detail")
    by_bank = (
        stacked(source_counts).fillna(0, count_cols).groupBy("bank_name", "activity")
    )
    totals = by_bank.agg(*[F.sum(name).alias(name) for name in count_cols])
    return totals.filter(greatest(*count_cols) > 0).withColumns(
        {
            "detail_gap": col("n_detail") - col("n_scored"),
            "roster_gap": col("n_ranked") - col("n_scored"),
        }
    )


def roster_gaps(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return managers whose points for the period the leaderboard drops or double-counts, with the roster error."""
    warehouse = open_warehouse(spark, source)
    roster = warehouse["roster"]
    by_manager = compute_daily_scores(warehouse, config, config.period).groupBy(
        "manager_id", "bank_name", "account"
    )
    by_account = roster.groupBy("bank_name", "account").agg(
        count("*").alias("n_matches")
    )
    by_id = roster.groupBy(spelled_id(col("manager_id")).alias("manager_id")).agg(
        count("*").alias("n_id_matches")
    )
    matched = (
        by_manager.agg(F.sum("points").alias("points"))
        .join(by_id, "manager_id", "left")
        .join(by_account, ["bank_name", "account"], "left")
        .fillna(0, ["n_matches", "n_id_matches"])
    )
    problem = (
        when(col("n_matches") > 1, "listed_twice")
        .when(col("n_id_matches") > 0, "mistyped")
        .otherwise("not_enrolled")
    )
    return matched.filter(col("n_matches") != 1).select(
        "manager_id",
        "bank_name",
        "account",
        "points",
        "n_matches",
        "n_id_matches",
        problem.alias("problem"),
    )


def attribution_transfers(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Aggregate the application points reattributed from a task's manager to the owner of the scanned QR code."""
    rewarded = get_rewarded_applications(
        open_warehouse(spark, source),
        config,
        config.since_start,
        "task_manager_id",
        "qr_id",
    )
    renames = {"task_manager_id": "from_manager_id", "manager_id": "to_manager_id"}
    reattributed = rewarded.filter(
        col("task_manager_id") != col("manager_id")
    ).withColumnsRenamed(renames)
    transfers = reattributed.groupBy(*renames.values()).agg(
        count("*").alias("n_applications"),
        count_distinct("qr_id").alias("n_codes"),
        (count("*") * config.points.of("application")).alias("points"),
    )
    manager_pair_window = Window.partitionBy(
        least(*renames.values()), greatest(*renames.values())
    )
    reverse_points = F.sum("points").over(manager_pair_window) - col("points")
    return transfers.withColumn("net_points", col("points") - reverse_points)
