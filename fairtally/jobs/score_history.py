"""Maintain the daily scores table, keeping it in sync with later activity that adds or revokes points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from fairtally.config import WEEKLY, CampaignConfig, Mode
from fairtally.plans.leaderboards import TOTAL_COLUMNS
from fairtally.plans.scores import SCORING_TABLES, RewardedRecords, compute_daily_scores
from fairtally.plans.tasks import build_marked_history
from fairtally.sources.keyed import KeyedTable
from fairtally.sources.store import Store, open_store
from fairtally.sources.warehouse import Source, open_warehouse

DAILY_SCORES = KeyedTable(
    "daily_scores",
    "day date, manager_id bigint, bank_id bigint, bank_name string, account string, manager_name string, "
    "points double, filings bigint, applications bigint, surveys bigint",
    keys=("day", "manager_id"),
)
_MAX_PARTS = 8


def all_daily_scores(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Compute daily scores since the start of the campaign, excluding milestones."""
    warehouse, config, period = (
        open_warehouse(spark, source),
        config.in_mode(Mode.WEEKLY),
        config.since_start,
    )
    rewarded = RewardedRecords.during(
        warehouse, config, period, build_marked_history(warehouse, config)
    )
    return compute_daily_scores(warehouse, config, period, rewarded)


def merge_daily_scores(store: Store, scores: DataFrame) -> DataFrame:
    """Sync the stored table to ``scores``, writing only the delta, and return the change type for each key.

    ``change`` is ``insert``, ``update``, ``delete`` or ``same``, based on the points and counts. The new
    values are read back from the table. The merge is atomic, so it is safe to retry.
    """
    stored = DAILY_SCORES.read(store)
    before = DAILY_SCORES.read_columns(store, TOTAL_COLUMNS)
    with store.transaction() as transaction:
        DAILY_SCORES.replace(transaction, stored, scores)
    DAILY_SCORES.compact(store, _MAX_PARTS)

    keys = list(DAILY_SCORES.keys)
    old = col("old")
    new = col("new")
    after = DAILY_SCORES.read_columns(store, TOTAL_COLUMNS).select(
        *keys, struct(*TOTAL_COLUMNS).alias("new")
    )
    joined = before.select(*keys, struct(*TOTAL_COLUMNS).alias("old")).join(
        after, keys, "full"
    )
    change = (
        when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(old != new, "update")
        .otherwise("same")
    )
    return joined.select(
        *keys, change.alias("change"), old["points"].alias("old_points"), "new.*"
    )


def update_score_history(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Rescore the full campaign from the current tables and merge the result into ``<output>/score_history``."""
    warehouse = open_warehouse(spark, source)
    warehouse.verify(SCORING_TABLES)
    return merge_daily_scores(
        open_store(spark, output, "score_history"),
        all_daily_scores(spark, warehouse, config),
    )
