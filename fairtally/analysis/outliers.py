"""Detect managers whose records pass the rules but bunch just on the passing side of a threshold.

Legitimate activity is independent of the thresholds, so the share of records that narrowly pass should be
similar across managers. Each signal takes a manager's rewarded records within a wider comparison range and
measures the share that are near the threshold. Restricting the comparison to that range avoids flagging
managers who are simply busy or fast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.text import spelled_id
from fairtally.operators.joins import join_summary, stacked
from fairtally.operators.ranking import with_high_cardinality_rank
from fairtally.plans.directory import get_eligible_managers
from fairtally.plans.filings import get_rewarded_filings
from fairtally.plans.surveys import get_rewarded_surveys
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import materialize

SIGNALS = ("paced_filings", "brief_surveys", "maxed_addresses")
# Upper bounds of the near-threshold range and the comparison range, as multiples of a time threshold.
_NEAR_THRESHOLD_FACTOR = 1.2
_COMPARISON_RANGE_FACTOR = 5.0


def _observation(
    signal: str, in_range: Column, near_threshold: Column, weight: Column | float = 1.0
) -> Column:
    trials = when(in_range, weight)
    return struct(
        lit(signal).alias("signal"),
        trials.alias("trials"),
        (trials * near_threshold.cast("int")).alias("hits"),
    )


def _time_limit_observation(signal: str, seconds: Column, limit: int) -> Column:
    return _observation(
        signal,
        seconds <= limit * _COMPARISON_RANGE_FACTOR,
        seconds <= limit * _NEAR_THRESHOLD_FACTOR,
    )


def _count_signal_hits(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Count records in the comparison range (``trials``) and near the threshold (``hits``) per manager and signal."""
    use_count = col("address_count")
    filing_signals = array(
        _time_limit_observation(
            "paced_filings", col("nearest_gap_seconds"), config.burst_seconds
        ),
        # Filings at the same address pass or fail together, so their weights sum to one trial.
        _observation(
            "maxed_addresses",
            use_count > 1,
            use_count >= config.max_address_uses - 1,
            weight=1 / use_count,
        ),
    )
    survey_signals = array(
        _time_limit_observation(
            "brief_surveys", col("duration_seconds"), config.min_survey_seconds
        )
    )
    observations = [
        get_rewarded_filings(warehouse, config, config.since_start).select(
            spelled_id(col("c_user")).alias("manager_id"), inline(filing_signals)
        ),
        get_rewarded_surveys(warehouse, config).select(
            col("lead_id").alias("manager_id"), inline(survey_signals)
        ),
    ]
    by_manager_signal = stacked(observations).groupBy("manager_id", "signal")
    return by_manager_signal.agg(
        F.sum("trials").alias("trials"), F.sum("hits").alias("hits")
    )


def manager_gaming_outliers(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Rank eligible managers with a rewarded filing or survey by evidence of threshold gaming.

    Each signal reports the share of the manager's in-range records that are near the threshold, and its z-score
    against the campaign baseline. ``suspicion`` is the sum of the positive z-scores and ``main_signal`` names the
    largest. The ranking prioritizes manual review and is not proof of gaming.
    """
    warehouse = open_warehouse(spark, source)
    eligible_managers = get_eligible_managers(warehouse, config)
    hit_counts = materialize(
        _count_signal_hits(warehouse, config).join(
            eligible_managers, "manager_id", "left_semi"
        )
    )
    baseline_rates = hit_counts.groupBy("signal").agg(
        try_divide(F.sum("hits"), F.sum("trials")).alias("usual")
    )
    expected = col("trials") * col("usual")
    z_score = try_divide(
        col("hits") - expected, sqrt(expected * greatest(1 - col("usual"), lit(0)))
    )
    signal_scores = join_summary(hit_counts, baseline_rates, ["signal"]).withColumns(
        {
            "share": F.round(try_divide("hits", "trials"), 4),
            "z": F.round(coalesce(z_score, lit(0)), 2),
        }
    )

    positive_z = when(col("z") > 0, col("z"))
    metrics = {
        f"{signal}_{metric}": F.max(when(col("signal") == signal, col(metric)))
        for signal in SIGNALS
        for metric in ("share", "z")
    }
    scores = signal_scores.groupBy("manager_id").agg(
        F.round(coalesce(F.sum(positive_z), lit(0)), 2).alias("suspicion"),
        F.max(when(col("z") > 0, struct("z", "signal")))["signal"].alias("main_signal"),
        *[metric.alias(name) for name, metric in metrics.items()],
    )
    return (
        with_high_cardinality_rank(scores, "suspicion", "suspicion_rank")
        .join(eligible_managers, "manager_id")
        .select(
            "manager_id",
            "bank_name",
            "manager_name",
            "account",
            "suspicion_rank",
            "suspicion",
            "main_signal",
            *metrics,
        )
    )
