"""Audit job: publish three reports for a period, each in full and split into valid and invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.jobs.groundwork import SharedIntermediates
from fairtally.jobs.losses import PARSE_LOSSES, ParseLossCollector, list_reports
from fairtally.operators.joins import stacked
from fairtally.plans.audits import (
    TaskAudits,
    filter_invalid_rows,
    build_filing_audit,
    filter_valid_rows,
)
from fairtally.plans.filings import compute_filing_verdicts
from fairtally.plans.tasks import build_task_history
from fairtally.sources.schemas import TABLES
from fairtally.sources.store import open_store
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import run_concurrently


def audit_run(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
    groundwork: SharedIntermediates | None = None,
) -> DataFrame:
    """Atomically publish the period's nine audit reports to ``<output>/audit`` and return the record ids in each.

    Reports are labelled with the period's end date. A rerun overwrites them without affecting other periods.
    A ``parse_losses`` table in the same store counts unparseable values in filings and applicants.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.verify(table for table in TABLES if table != "roster")
    groundwork = groundwork or SharedIntermediates()
    store = open_store(spark, output, "audit")
    loss_collector = ParseLossCollector(warehouse, groundwork.losses)

    with store.transaction() as transaction:
        label = transaction.label_for(config.period)

        def publish(name: str, audit: DataFrame) -> None:
            audit = transaction.put(name, audit, label)
            transaction.put_all(
                {
                    f"{name}_valid": filter_valid_rows(audit),
                    f"{name}_invalid": filter_invalid_rows(audit),
                },
                label,
            )

        def publish_task_audits() -> None:
            observed = loss_collector.watching("applicants")
            tasks = (
                build_task_history(observed, config, config.period)
                if groundwork.tasks is None
                else groundwork.tasks
            )
            audits = TaskAudits(
                warehouse, config, tasks, groundwork.particulars
            ).for_both()
            steps = [
                lambda: publish("application_audit", audits.applications()),
                lambda: publish("survey_audit", audits.surveys(groundwork.rates)),
            ]
            run_concurrently(spark, steps)

        def publish_filing_audit() -> None:
            verdicts = compute_filing_verdicts(
                warehouse,
                config,
                config.period,
                whole=loss_collector.watching("filings"),
            )
            publish("filing_audit", build_filing_audit(verdicts, warehouse, config))

        run_concurrently(spark, [publish_task_audits, publish_filing_audit])
        transaction.put(PARSE_LOSSES, loss_collector.report(), label)

    def read_record_ids(name: str) -> DataFrame:
        report = store.read(name, label)
        return report.select(
            lit(name).alias("report"),
            col(report.columns[0]).alias("record_id"),
            "bank_name",
        )

    return stacked(map(read_record_ids, list_reports(store))).withColumn(
        "period_end", lit(config.period.end)
    )
