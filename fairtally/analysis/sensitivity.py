"""Sensitivity analysis of the scoring thresholds. All settings are evaluated in one pass rather than one run each."""

from collections.abc import Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.operators.cooldown import sweep_cooldowns
from fairtally.plans.applications import applications
from fairtally.plans.directory import IDENTITY_COLUMNS
from fairtally.plans.filings import get_rewarded_filings
from fairtally.plans.tasks import CUSTOMER_KEYS
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize


def cooldown_sensitivity(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    cooldowns: Sequence[int] = (30, 60, 90, 100, 120, 180),
) -> DataFrame:
    """Count applications that would score per bank and cooldown length, with gains and losses against ``config``."""
    history = applications(open_warehouse(spark, source), config).select(
        "task_id", "applied_at", *IDENTITY_COLUMNS
    )
    history = materialize(history)
    retained = history.withColumn(
        "kept_under", lit(sorted({*cooldowns, config.cooldown_days}))
    )
    for keys in CUSTOMER_KEYS.values():
        retained = sweep_cooldowns(
            retained, keys, "applied_at", "task_id", "kept_under"
        )

    in_campaign = col("applied_at") >= config.campaign_start
    candidates = history.filter(in_campaign & col("id_card").isNotNull()).select(
        "bank_id"
    )
    outcomes = retained.filter(in_campaign).select("bank_id", "kept_under")
    counts = (
        outcomes.unionByName(candidates, allowMissingColumns=True)
        .groupBy("bank_id", "kept_under")
        .count()
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    in_scenario = array_contains("kept_under", col("cooldown_days"))
    in_baseline = array_contains("kept_under", config.cooldown_days)
    scenarios = counts.withColumn("cooldown_days", explode(lit(sorted(set(cooldowns)))))
    return scenarios.groupBy("cooldown_days", "bank_id").agg(
        sum_counts_if(col("kept_under").isNull()).alias("n_candidates"),
        sum_counts_if(in_scenario).alias("n_scored"),
        sum_counts_if(in_scenario & ~in_baseline).alias("n_gained"),
        sum_counts_if(in_baseline & ~in_scenario).alias("n_lost"),
    )


def filing_threshold_sensitivity(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    bursts: Sequence[int] = (60, 120, 180, 240, 300),
    caps: Sequence[int] = (4, 8, 16),
) -> DataFrame:
    """Count filings that would score and creators whose count would change, per burst limit and address cap.

    A filing that passes a stricter setting also passes the most lenient one, so the rules run once with that setting.
    """
    lenient_config = replace(
        config,
        burst_seconds=min(*bursts, config.burst_seconds),
        max_address_uses=max(*caps, config.max_address_uses),
    )
    candidates = get_rewarded_filings(
        open_warehouse(spark, source), lenient_config, config.since_start
    )

    def count_scored(burst: int, cap: int) -> Column:
        gap = col("nearest_gap_seconds")
        return count_if((gap.isNull() | (gap > burst)) & (col("address_count") <= cap))

    scenarios = {
        f"n_{burst}_{cap}": (burst, cap) for burst, cap in product(bursts, caps)
    }
    creator_counts = candidates.groupBy("c_user").agg(
        count_scored(config.burst_seconds, config.max_address_uses).alias("today"),
        *[
            count_scored(*thresholds).alias(name)
            for name, thresholds in scenarios.items()
        ],
    )
    summaries = [
        struct(
            lit(burst).alias("burst_seconds"),
            lit(cap).alias("max_address_uses"),
            coalesce(F.sum(name), lit(0)).alias("n_scored"),
            count_if(col(name) > 0).alias("n_creators"),
            count_if(col(name) != col("today")).alias("n_creators_changed"),
        )
        for name, (burst, cap) in scenarios.items()
    ]
    return creator_counts.agg(array(*summaries).alias("summaries")).select(
        inline("summaries")
    )
