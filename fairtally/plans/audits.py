"""Audit reports: every record in the period with each rule's verdict, so managers can see why a record failed."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.functions.text import readable_phone, spelled_id
from fairtally.functions.times import during
from fairtally.operators.joins import join_summary
from fairtally.plans.applications import compute_application_verdicts
from fairtally.plans.directory import (
    IDENTITY_COLUMNS,
    get_active_banks,
    bank_is_active,
    get_managers,
    get_customer_names,
    with_decoded_contacts,
)
from fairtally.plans.filings import compute_filing_verdicts
from fairtally.plans.surveys import compute_survey_verdicts
from fairtally.plans.tasks import get_enriched_tasks, build_task_history
from fairtally.sources.warehouse import (
    APPLIED,
    FINISHED,
    Source,
    Warehouse,
    open_warehouse,
)
from fairtally.workspace import materialize

UNKNOWN_SEASON = "-1"


def filter_valid_rows(audit: DataFrame) -> DataFrame:
    """Return the rows of an audit report that passed every rule."""
    return audit.filter(col(_verdict_column(audit)))


def filter_invalid_rows(audit: DataFrame) -> DataFrame:
    """Return the rows of an audit report whose overall verdict is false or null."""
    return audit.filter(~col(_verdict_column(audit)).eqNullSafe(True))


def _verdict_column(audit: DataFrame) -> str:
    """Return the overall verdict column's name. Application audits have a single rule and no ``is_valid`` column."""
    return "is_valid" if "is_valid" in audit.columns else "cooldown_kept"


class TaskAudits:
    """Builds a period's application and survey audits from a shared task history and customer name lookup."""

    def __init__(
        self,
        warehouse: Warehouse,
        config: CampaignConfig,
        tasks: DataFrame | None = None,
        particulars: DataFrame | None = None,
    ) -> None:
        self._warehouse = warehouse
        self._config = config
        self._particulars = particulars
        self._tasks = (
            build_task_history(warehouse, config, config.period)
            if tasks is None
            else tasks
        )
        in_period = during(col("applied_at"), config.period) | during(
            col("finished_at"), config.period
        )
        self._names = get_customer_names(warehouse, self._tasks.filter(in_period))

    def for_both(self) -> Self:
        """Materialize the customer name lookup so both reports can reuse it."""
        self._names = materialize(self._names)
        return self

    def applications(self) -> DataFrame:
        verdicts = compute_application_verdicts(
            self._warehouse, self._config, self._config.period, self._tasks
        )
        verdicts = verdicts.select("task_id", *IDENTITY_COLUMNS, "cooldown_kept")
        return self._described(verdicts, APPLIED).select(
            "task_id",
            "bank_name",
            "customer_name",
            "id_card",
            "mobile",
            "marketing_manager",
            "lead_manager",
            "origin",
            "qr_name",
            "qr_label",
            "product_name",
            "apply_date",
            "state",
            "rec_amount",
            "qr_id",
            "cooldown_kept",
        )

    def surveys(self, rates: DataFrame | None = None) -> DataFrame:
        verdicts = compute_survey_verdicts(
            self._warehouse, self._config, self._config.period, self._tasks, rates
        )
        return self._described(verdicts, FINISHED).select(
            "task_id",
            "bank_name",
            "customer_name",
            "id_card",
            "mobile",
            "loan_apply_id",
            "product_name",
            "marketing_manager",
            "lead_manager",
            "finish_rate",
            (col("duration_seconds") / 60).alias("duration_minutes"),
            "finished_at",
            "status",
            "cooldown_kept",
            "duration_ok",
            "completion_ok",
            "is_valid",
        )

    def _described(self, verdicts: DataFrame, time_col: str) -> DataFrame:
        """Enrich verdicts with task details, using the registered customer name instead of the one on the task.

        Product and amount are null unless the application was made at an active bank during the campaign.
        """
        config = self._config
        warehouse = self._warehouse.around(self._config.period, time_col)
        in_period = during(col(time_col), config.period)
        details = get_enriched_tasks(
            warehouse, config, in_period, particulars=self._particulars
        ).drop("customer_name")
        show_product = bank_is_active(config) & (
            col("apply_date") >= config.campaign_start
        )
        masked_cols = {
            name: when(show_product, col(name))
            for name in ("product_name", "rec_amount")
        }
        with_names = join_summary(verdicts, self._names, IDENTITY_COLUMNS)
        return with_decoded_contacts(
            with_names.join(details, "task_id").withColumns(masked_cols)
        )


def build_filing_audit(
    verdicts: DataFrame, warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    """Build the ``filing_audit`` report from the period's ``compute_filing_verdicts`` output."""
    join_keys = {
        "bank_id": spelled_id(col("bank_id")),
        "manager_id": spelled_id(col("c_user")),
    }
    with_names = (
        verdicts.withColumns(join_keys)
        .join(get_active_banks(warehouse, config), "bank_id", "left")
        .join(get_managers(warehouse).drop("bank_id"), "manager_id", "left")
    )
    return with_names.select(
        "filing_id",
        "bank_name",
        "manager_name",
        "account",
        "customer_name",
        "created_at",
        coalesce("season", lit(UNKNOWN_SEASON)).alias("season"),
        readable_phone(col("phone")).alias("phone"),
        col("real_address").alias("address"),
        "spacing_ok",
        "is_first",
        "season_rejected",
        "address_ok",
        col("created_at").cast("date").alias("created_date"),
        "is_valid",
    )


def filing_audit(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the period's filings with their four verdicts. ``bank_name`` is null when no active bank matches."""
    warehouse = open_warehouse(spark, source)
    return build_filing_audit(
        compute_filing_verdicts(warehouse, config, config.period), warehouse, config
    )


def application_audit(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the period's applications with their cooldown verdict, customer, managers, QR code and product."""
    return TaskAudits(open_warehouse(spark, source), config).applications()


def survey_audit(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the surveys finished in the period with their cooldown, duration and completeness verdicts."""
    return TaskAudits(open_warehouse(spark, source), config).surveys()


def filing_audit_valid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited filings that passed all four rules."""
    return filter_valid_rows(filing_audit(spark, source, config))


def filing_audit_invalid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited filings that failed at least one rule."""
    return filter_invalid_rows(filing_audit(spark, source, config))


def application_audit_valid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited applications that passed both cooldown checks."""
    return filter_valid_rows(application_audit(spark, source, config))


def application_audit_invalid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited applications that failed either cooldown check."""
    return filter_invalid_rows(application_audit(spark, source, config))


def survey_audit_valid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited surveys that passed the cooldown, duration and completeness checks."""
    return filter_valid_rows(survey_audit(spark, source, config))


def survey_audit_invalid(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the audited surveys that failed a rule or have no finish rate."""
    return filter_invalid_rows(survey_audit(spark, source, config))
