"""Manager and bank leaderboards. Results are not truncated, and ties share the minimum rank."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from fairtally.config import MONTHLY, WEEKLY, CampaignConfig, Mode
from fairtally.functions.times import week_end
from fairtally.operators.ranking import with_high_cardinality_rank, with_ranks
from fairtally.plans.scores import compute_daily_scores
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse

COUNT_COLUMNS = ("filings", "applications", "surveys")
TOTAL_COLUMNS = ("points", *COUNT_COLUMNS)


def compute_roster_totals(
    scores: DataFrame, roster: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Aggregate daily ``scores`` and left join the totals to the roster, filling missing totals with zero.

    The join is an exact match on bank name and account, so managers missing from the roster are not ranked.
    Throughout this module, ``per`` lists the columns that identify a period. They must exist in both inputs.
    """
    manager_keys = [*per, "bank_name", "manager_name", "account"]
    totals = (
        scores.groupBy(*manager_keys)
        .agg(*[F.sum(name).alias(name) for name in TOTAL_COLUMNS])
        .drop("manager_name")
    )
    joined = roster.select(*manager_keys).join(
        totals, [*per, "bank_name", "account"], "left"
    )
    return joined.select(*manager_keys, *TOTAL_COLUMNS).fillna(0, TOTAL_COLUMNS)


def summarise_managers(enrolled: DataFrame) -> DataFrame:
    return enrolled.select("manager_name", "account", *TOTAL_COLUMNS)


def rank_managers(enrolled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    ranked = with_ranks(
        enrolled, "points", {"overall_rank": per, "rank_in_bank": [*per, "bank_name"]}
    )
    return ranked.select(
        *per,
        "bank_name",
        "manager_name",
        "account",
        "points",
        "overall_rank",
        "rank_in_bank",
        *COUNT_COLUMNS
    )


def rank_banks(enrolled: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in TOTAL_COLUMNS]
    banks = enrolled.groupBy(*per, "bank_name").agg(
        count("*").alias("managers"), *sum_exprs
    )
    banks = banks.withColumn("mean_points", col("points") / col("managers"))
    ranked = with_high_cardinality_rank(banks, "mean_points", "bank_rank", per)
    return ranked.select(
        *per,
        "bank_name",
        "points",
        "mean_points",
        "bank_rank",
        "managers",
        *COUNT_COLUMNS
    )


def _compute_period_totals(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    return compute_roster_totals(
        compute_daily_scores(warehouse, config, config.period), warehouse["roster"]
    )


def manager_summary(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return each enrolled manager's points and credits for the period, without bank or rank."""
    return summarise_managers(
        _compute_period_totals(open_warehouse(spark, source), config)
    )


def manager_ranking(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Rank enrolled managers by the period's points, overall and per bank, including those with no activity."""
    return rank_managers(_compute_period_totals(open_warehouse(spark, source), config))


def manager_ranking_monthly(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return ``manager_ranking`` with channel and referral milestone points included."""
    return manager_ranking(spark, source, config.in_mode(Mode.MONTHLY))


def bank_ranking(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Rank banks by mean points per enrolled manager. Managers with no activity lower the mean."""
    return rank_banks(_compute_period_totals(open_warehouse(spark, source), config))


def bank_ranking_monthly(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return ``bank_ranking`` with channel and referral milestone points included."""
    return bank_ranking(spark, source, config.in_mode(Mode.MONTHLY))


def campaign_standings(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return each manager's cumulative points, ranks and rank change for every week of the contest.

    Managers appear from their first week with points, whether or not they are on the roster.
    """
    scores = compute_daily_scores(open_warehouse(spark, source), config, config.contest)
    active_weeks = scores.groupBy(
        "manager_id", "bank_id", week_end(col("day")).alias("week")
    ).agg(F.sum("points").alias("points"))
    # Forward-fill each active week's running total into the inactive weeks that follow it.
    manager_window = Window.partitionBy("manager_id").orderBy("week")
    last_covered = coalesce(
        date_sub(lead("week").over(manager_window), 7),
        lit(config.contest.sundays()[-1]),
    )
    week_ranges = active_weeks.withColumns(
        {
            "total_points": F.sum("points").over(manager_window),
            "last_covered": last_covered,
        }
    )
    weeks = week_ranges.withColumn(
        "period_end", explode(sequence("week", "last_covered", expr("INTERVAL 7 DAYS")))
    )
    week_points = when(col("period_end") == col("week"), col("points")).otherwise(0.0)
    weeks = weeks.select(
        "period_end",
        "manager_id",
        "bank_id",
        week_points.alias("week_points"),
        "total_points",
    )

    ranked = with_ranks(
        weeks,
        "total_points",
        {"overall_rank": ["period_end"], "rank_in_bank": ["period_end", "bank_id"]},
    )
    previous_rank = lag("overall_rank").over(
        Window.partitionBy("manager_id").orderBy("period_end")
    )
    return ranked.withColumn("places_gained", previous_rank - col("overall_rank"))
