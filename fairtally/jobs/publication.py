"""Publish a period's audit and scoring reports under stable catalog table names that point to the current version."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairtally.config import CampaignConfig
from fairtally.jobs.audit import audit_run
from fairtally.jobs.groundwork import SharedIntermediates
from fairtally.jobs.losses import list_reports
from fairtally.jobs.scoring import scoring_run, totals_by_bank
from fairtally.sources.catalog import register_reports
from fairtally.sources.schemas import TABLES
from fairtally.sources.store import open_store
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import run_concurrently


def publish_period(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig,
    output: str,
    database: str,
) -> DataFrame:
    """Audit and score ``config.period`` and register each report as the table ``database.<report>``.

    Each table holds all periods published to ``output``, identified by ``period_end``. A rerun overwrites only its
    own period and stores nothing for unchanged reports. After an interruption, each table exposes either its old or
    its new version, and a rerun updates the rest. Weekly and monthly reports share names, so use a separate
    database per mode. Returns the control totals for all periods, read from the catalog tables.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.verify(TABLES)
    jobs = (audit_run, scoring_run)
    intermediates = SharedIntermediates.lay(warehouse, config)
    filtered_warehouse = warehouse.replacing(filings=intermediates.filings)
    run_concurrently(
        spark,
        [
            partial(
                job, spark, filtered_warehouse, config, output, groundwork=intermediates
            )
            for job in jobs
        ],
    )
    tables = {}
    for store in (
        open_store(spark, output, name) for name in ("audit", config.mode.value)
    ):
        register_reports(
            store, database, list_reports(store), switch=[str(config.period.end)]
        )
        tables |= {
            report: spark.table(f"{database}.{report}")
            for report in list_reports(store)
        }
    return totals_by_bank(tables)
