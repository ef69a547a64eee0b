"""Backfill the weekly leaderboards for the entire contest."""

from collections.abc import Iterable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from fairtally.config import WEEKLY, CampaignConfig, ConfigError, Mode, Period
from fairtally.functions.checksums import checksum, fingerprint
from fairtally.functions.times import week_end
from fairtally.operators.joins import stacked
from fairtally.plans.leaderboards import (
    compute_roster_totals,
    rank_banks,
    rank_managers,
)
from fairtally.plans.scores import SCORING_TABLES, compute_daily_scores
from fairtally.sources.store import Store, open_store
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse
from fairtally.workspace import run_concurrently, materialize

RANKINGS = {"manager_ranking": rank_managers, "bank_ranking": rank_banks}
_INPUT_TABLES = (*SCORING_TABLES, "roster")


def input_fingerprint(warehouse: Warehouse, config: CampaignConfig) -> str:
    """Hash the rankings' input tables and rules. All rows are included because later rows affect earlier weeks."""
    warehouse.verify(_INPUT_TABLES)
    checksums = (
        warehouse[table].agg(
            lit(table).alias("table"),
            checksum(warehouse[table].columns).alias("checksum"),
        )
        for table in _INPUT_TABLES
    )
    return fingerprint(
        sorted(map(tuple, stacked(checksums).collect())),
        replace(config, period=config.contest),
    )


def publish_weeks(
    store: Store,
    warehouse: Warehouse,
    config: CampaignConfig,
    sundays: Iterable[date],
    input_hash: str | None = None,
) -> None:
    """Overwrite the manager and bank rankings for the given weeks only, recording their ``input_fingerprint``.

    The rules are evaluated once for all weeks, and each ranking is written in a single pass.
    """
    sundays = sorted(set(sundays))
    if any(Period.week_of(day).end != day for day in sundays):
        raise ConfigError("a week is named by its Sunday")
    if not sundays:
        return
    input_hash = input_hash or input_fingerprint(warehouse, config)
    date_range = Period(Period.week_of(sundays[0]).start, sundays[-1])
    scores = compute_daily_scores(
        warehouse, config.in_mode(Mode.WEEKLY), date_range
    ).withColumn("period_end", week_end(col("day")))
    roster = warehouse["roster"].withColumn("period_end", explode(lit(sundays)))
    roster_totals = materialize(
        compute_roster_totals(scores, roster, per=["period_end"])
    )
    with store.transaction() as transaction:

        def publish(name: str) -> None:
            ranking = RANKINGS[name](roster_totals, per=["period_end"])
            transaction.put_by_date(
                name, ranking, "period_end", [str(sunday) for sunday in sundays]
            )

        run_concurrently(store.spark, [partial(publish, name) for name in RANKINGS])
        transaction.progress.update(
            {f"input of {sunday}": input_hash for sunday in sundays}
        )


def leaderboard_backfill(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
    republish: Iterable[date] = (),
) -> DataFrame:
    """Backfill missing or stale contest weeks in ``<output>/leaderboards``.

    A week is published if it is missing, its input data or rules have changed, or it is listed in ``republish``.
    Returns the stored manager rankings for all weeks. Points and ranks are per week, not cumulative.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, output, "leaderboards")
    input_hash = input_fingerprint(warehouse, config)
    stale = [
        sunday
        for sunday in config.contest.sundays()
        if store.progress.get(f"input of {sunday}") != input_hash
    ]
    publish_weeks(store, warehouse, config, [*stale, *republish], input_hash)
    return store.read("manager_ranking")
