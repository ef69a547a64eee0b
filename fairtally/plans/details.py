"""Detail reports that accompany the scores, listing valid records with readable contact details.

Each report applies its own bank and customer filters, so the details may not reconcile with the scores.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, month, when, year

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.labels import SURVEY_STATUSES
from fairtally.functions.text import readable_phone, spelled_id
from fairtally.functions.times import during, text_during, on_or_before_end
from fairtally.plans.applications import application_cooldown
from fairtally.plans.directory import (
    IDENTITY_COLUMNS,
    bank_is_active,
    get_managers,
    get_village_banks,
    with_decoded_contacts,
)
from fairtally.plans.filings import get_rewarded_filings
from fairtally.plans.surveys import get_rewarded_surveys
from fairtally.plans.tasks import (
    CUSTOMER_KEYS,
    with_manager_attribution,
    get_admitted_customer_tasks,
    get_enriched_tasks,
)
from fairtally.sources.warehouse import FINISHED, Source, Warehouse, open_warehouse


def build_filing_details(
    rewarded: DataFrame, warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    """Build the ``valid_filings`` report from the period's rewarded filings."""
    period_filings = warehouse.around(config.period)["filings"].filter(
        text_during(col("c_date"), config.period)
    )
    filing_attributes = period_filings.select(
        col("id").alias("filing_id"),
        spelled_id(col("bank_id")).alias("bank_id"),
        spelled_id(col("c_user")).alias("manager_id"),
        col("name").alias("customer_name"),
        col("extentive45").alias("season"),
    )
    with_names = (
        rewarded.join(filing_attributes, "filing_id")
        .join(get_village_banks(warehouse, config), "bank_id")
        .join(get_managers(warehouse).drop("bank_id"), "manager_id")
        .dropna(subset=["manager_name", "account", "customer_name"])
    )
    return with_names.select(
        "filing_id",
        "bank_name",
        "manager_name",
        "account",
        "customer_name",
        "created_at",
        "season",
        readable_phone(col("phone")).alias("phone"),
        "address",
        "address_count",
    )


def build_application_details(
    warehouse: Warehouse,
    config: CampaignConfig,
    period: Period,
    tasks: DataFrame | None = None,
    task_details: DataFrame | None = None,
) -> DataFrame:
    """Build the ``valid_applications`` report for any period.

    Pass ``tasks`` and ``task_details`` to reuse the results of ``build_task_history`` and ``build_task_details``.
    """
    apply_time = col("loan_apply_time")
    if tasks is None:
        tasks = with_manager_attribution(
            get_admitted_customer_tasks(
                warehouse, config, on_or_before_end(apply_time, period)
            ),
            warehouse,
        )
    attributed_tasks = tasks.filter(
        bank_is_active(config) & col("manager_id").isNotNull()
    )
    history = attributed_tasks.select("task_id", "applied_at", *IDENTITY_COLUMNS)
    deduplicated = application_cooldown(config).cascade(
        history, CUSTOMER_KEYS.values(), period
    )
    in_scope = during(apply_time, period) & (apply_time >= config.campaign_start)
    details = get_enriched_tasks(
        warehouse.around(period), config, in_scope, particulars=task_details
    )
    return with_decoded_contacts(deduplicated.join(details, "task_id")).select(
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
        year("apply_date").alias("apply_year"),
        month("apply_date").alias("apply_month"),
    )


def build_survey_details(
    rewarded: DataFrame,
    warehouse: Warehouse,
    config: CampaignConfig,
    task_details: DataFrame | None = None,
) -> DataFrame:
    """Build the ``valid_surveys`` report from the period's rewarded surveys.

    Pass ``task_details`` to reuse the result of ``build_task_details``.
    """
    in_period = during(col(FINISHED), config.period)
    details = get_enriched_tasks(
        warehouse.around(config.period, FINISHED),
        config,
        in_period,
        "task_manager_id",
        task_details,
    )
    show_details = col("research_status").isin(*SURVEY_STATUSES) & bank_is_active(
        config
    )
    detail_cols = (
        "bank_name",
        "customer_name",
        "id_card",
        "mobile",
        "product_name",
        "marketing_manager",
        "lead_manager",
    )
    masked = rewarded.join(details, "task_id").withColumns(
        {name: when(show_details, col(name)) for name in detail_cols}
    )
    return with_decoded_contacts(masked).select(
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
    )


def valid_filings(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the period's rewarded filings at village banks with a non-null manager name, account and customer name."""
    warehouse = open_warehouse(spark, source)
    return build_filing_details(
        get_rewarded_filings(warehouse, config, config.period), warehouse, config
    )


def valid_applications(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the period's applications at active banks that pass the cascaded cooldown.

    Unlike scoring, this report includes test customers and the placeholder bank when applying the cooldown.
    """
    return build_application_details(
        open_warehouse(spark, source), config, config.period
    )


def valid_surveys(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return the period's rewarded surveys.

    Bank, customer, manager and product details are null unless the survey was closed at an active bank.
    The marketing manager is the task's own, even if the application was attributed to a QR code's owner.
    """
    warehouse = open_warehouse(spark, source)
    return build_survey_details(
        get_rewarded_surveys(warehouse, config, config.period), warehouse, config
    )
