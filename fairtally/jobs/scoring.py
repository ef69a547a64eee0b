"""Scoring jobs: daily scores, three leaderboards and three detail reports, plus four monthly QR code reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fairtally.config import MONTHLY, WEEKLY, CampaignConfig, Mode
from fairtally.functions.times import during
from fairtally.jobs.groundwork import SharedIntermediates
from fairtally.jobs.losses import PARSE_LOSSES, ParseLossCollector, list_reports
from fairtally.jobs.roster import read_roster_sheet
from fairtally.operators.joins import stacked
from fairtally.plans.applications import get_rewarded_applications
from fairtally.plans.details import (
    build_application_details,
    build_filing_details,
    build_survey_details,
)
from fairtally.plans.filings import get_rewarded_filings
from fairtally.plans.leaderboards import (
    compute_roster_totals,
    rank_banks,
    rank_managers,
    summarise_managers,
)
from fairtally.plans.milestones import (
    MILESTONE_COLUMNS,
    build_qr_month_applications,
    build_qr_month_report,
)
from fairtally.plans.scores import RewardedRecords, compute_daily_scores
from fairtally.plans.surveys import get_rewarded_surveys
from fairtally.plans.tasks import build_task_history
from fairtally.sources.bucketed import BucketedTables, bucket_tables
from fairtally.sources.schemas import TABLES
from fairtally.sources.store import StoreView, Transaction, open_store
from fairtally.sources.warehouse import CatalogTables, Source, Warehouse, open_warehouse
from fairtally.workspace import run_concurrently, new_scratch_folder, materialize

DAY_SORT_KEYS = ("day", "manager_id")
BANK_SORT_KEYS = ("bank_name", "account", "manager_name")


class _Publisher:
    """Writes one period's reports in a transaction, evaluating each rule once and sharing the result across reports."""

    def __init__(
        self,
        transaction: Transaction,
        warehouse: Warehouse,
        config: CampaignConfig,
        groundwork: SharedIntermediates,
    ) -> None:
        self._transaction = transaction
        self._warehouse = warehouse
        self._config = config
        self._label = transaction.label_for(config.period)
        self._groundwork = groundwork
        self._meter = ParseLossCollector(warehouse, groundwork.losses)

    def publish(self) -> None:
        warehouse = self._warehouse
        config = self._config
        period = self._config.period
        is_monthly = config.mode is Mode.MONTHLY
        # The QR code reports cover all months, regardless of the reporting period.
        date_range, extra_cols = (
            (config.since_start, MILESTONE_COLUMNS) if is_monthly else (period, ())
        )
        shared_details = self._groundwork.particulars

        def evaluate_task_rules() -> list[DataFrame]:
            monitored_warehouse, tasks = (
                self._meter.watching("applicants"),
                self._groundwork.tasks,
            )
            if is_monthly or tasks is None:
                tasks = build_task_history(monitored_warehouse, config, date_range)
            rules = [
                lambda: get_rewarded_applications(
                    warehouse, config, date_range, *extra_cols, tasks=tasks
                ).drop("mobile", "id_card"),
                lambda: get_rewarded_surveys(
                    warehouse, config, period, tasks, self._groundwork.rates
                ),
                lambda: build_application_details(
                    warehouse,
                    config,
                    date_range,
                    tasks,
                    None if is_monthly else shared_details,
                ),
            ]
            return run_concurrently(
                warehouse.spark,
                [lambda rule=rule: materialize(rule()) for rule in rules],
            )

        def evaluate_filing_rules() -> DataFrame:
            return materialize(
                get_rewarded_filings(
                    warehouse, config, period, whole=self._meter.watching("filings")
                )
            )

        (applications, surveys, application_details), filings = run_concurrently(
            warehouse.spark, [evaluate_task_rules, evaluate_filing_rules]
        )
        steps = [
            lambda: self._scores(RewardedRecords(filings, applications, surveys)),
            lambda: self._put(
                "valid_filings", build_filing_details(filings, warehouse, config)
            ),
            lambda: self._put(
                "valid_applications",
                application_details.filter(during(col("apply_date"), period)),
            ),
            lambda: self._put(
                "valid_surveys",
                build_survey_details(surveys, warehouse, config, shared_details),
            ),
        ]
        if is_monthly:
            steps.append(
                lambda: self._qr_code_reports(applications, application_details)
            )
        run_concurrently(warehouse.spark, steps)

    def _scores(self, rewarded: RewardedRecords) -> None:
        name = (
            "daily_scores_monthly"
            if self._config.mode is Mode.MONTHLY
            else "daily_scores"
        )
        scores = compute_daily_scores(
            self._warehouse, self._config, self._config.period, rewarded
        )
        roster = self._meter.watching("roster")["roster"]
        roster_totals = materialize(
            compute_roster_totals(
                self._put(name, scores.orderBy(*DAY_SORT_KEYS)), roster
            )
        )
        run_concurrently(
            self._warehouse.spark,
            [
                lambda: self._put(
                    "manager_ranking",
                    rank_managers(roster_totals).orderBy(*BANK_SORT_KEYS),
                ),
                lambda: self._put(
                    "manager_summary",
                    summarise_managers(roster_totals.orderBy(*BANK_SORT_KEYS)),
                ),
                lambda: self._put(
                    "bank_ranking", rank_banks(roster_totals).orderBy("bank_name")
                ),
                lambda: self._put(PARSE_LOSSES, self._meter.report()),
            ],
        )

    def _qr_code_reports(
        self, applications: DataFrame, application_details: DataFrame
    ) -> None:
        qr_months = materialize(
            build_qr_month_report(applications, self._warehouse, self._config)
        )
        qr_applications = build_qr_month_applications(
            qr_months, self._warehouse, self._config, application_details
        )
        is_qualified = col("qualified")
        reports = {
            "qr_month_qualified": qr_months.filter(is_qualified),
            "qr_month_unqualified": qr_months.filter(~is_qualified),
            "qr_qualified_applications": qr_applications.filter(is_qualified),
            "qr_unqualified_applications": qr_applications.filter(~is_qualified),
        }
        self._transaction.put_all(reports, self._label)

    def _put(self, name: str, report: DataFrame) -> DataFrame:
        return self._transaction.put(name, report, self._label)


def totals_by_bank(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Aggregate row counts and points by report, ``period_end`` and bank."""

    def normalize_report(name: str, report: DataFrame) -> DataFrame:
        bank_name = (
            col("bank_name")
            if "bank_name" in report.columns
            else lit(None).cast("string")
        )
        points = (
            col("points") if "points" in report.columns else lit(None).cast("double")
        )
        return report.select(lit(name), "period_end", bank_name, points).toDF(
            *group_keys, "points"
        )

    group_keys = ("report", "period_end", "bank_name")
    grouped = stacked(
        normalize_report(name, report) for name, report in reports.items()
    ).groupBy(*group_keys)
    return grouped.agg(count("*").alias("n_rows"), F.sum("points").alias("points"))


def control_totals(store: StoreView, config: CampaignConfig) -> DataFrame:
    """Compute ``totals_by_bank`` for the period's published reports."""
    end = config.period.end
    reports = {
        name: store.read(name, str(end)).withColumn("period_end", lit(end))
        for name in list_reports(store)
    }
    return totals_by_bank(reports).select(
        "report", "bank_name", "period_end", "n_rows", "points"
    )


def scoring_run(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig,
    output: str | None = None,
    roster: DataFrame | None = None,
    groundwork: SharedIntermediates | None = None,
) -> DataFrame:
    """Score ``config.period`` in ``config.mode``, publish the reports atomically and return their control totals.

    Reports are written to ``<output>/weekly`` or ``<output>/monthly``, labelled with the period's end date. A rerun
    overwrites only that period. ``roster``, if provided, overrides the source's roster table.
    An additional ``parse_losses`` report counts unparseable values in the filings, applicants and roster tables.
    """
    warehouse = open_warehouse(spark, source)
    if roster is not None:
        warehouse = warehouse.replacing(roster=roster)
    warehouse.verify(TABLES)
    store = open_store(spark, output, config.mode.value)
    with store.transaction() as transaction:
        _Publisher(
            transaction, warehouse, config, groundwork or SharedIntermediates()
        ).publish()
    return control_totals(store, config)


def weekly_scoring_run(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Call ``scoring_run`` in weekly mode, which publishes seven reports."""
    return scoring_run(spark, source, config.in_mode(Mode.WEEKLY), output)


def monthly_scoring_run(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = MONTHLY,
    output: str | None = None,
) -> DataFrame:
    """Call ``scoring_run`` in monthly mode, which includes milestones and publishes eleven reports."""
    return scoring_run(spark, source, config.in_mode(Mode.MONTHLY), output)


def bucketed_scoring_run(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Bucket the largest tables, with one bucket per shuffle partition, then call ``scoring_run`` on them.

    Later runs on the same data can reuse ``<output>/bucketed`` through ``BucketedTables``.
    """
    warehouse = open_warehouse(spark, source)
    output = output or new_scratch_folder(spark, "scoring")
    store = bucket_tables(
        spark, warehouse, output, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return scoring_run(spark, BucketedTables(store, warehouse), config, output)


def score_catalog(
    spark: SparkSession,
    database: str,
    roster_sheet: str,
    table_names: Mapping[str, str] | None = None,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Call ``scoring_run`` directly on the tables in a catalog ``database`` and the manually maintained roster sheet.

    ``table_names`` maps logical table names to catalog names where they differ. Question groups and group
    exemptions may be stored as separate tables; see ``CatalogTables``.
    """
    qualified_names = {
        table: f"{database}.{name}" for table, name in (table_names or {}).items()
    }
    tables = CatalogTables(spark, f"{database}.", qualified_names)
    return scoring_run(
        spark, tables, config, output, read_roster_sheet(spark, roster_sheet)
    )
