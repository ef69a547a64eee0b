"""Monthly milestones: a channel or referral QR code earns its owner points when it reaches its application target."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, month, year

from fairtally.config import MONTHLY, CampaignConfig
from fairtally.functions.labels import look_up, qr_label_name
from fairtally.operators.joins import join_skewed_details
from fairtally.operators.per_key import top_n_per_key
from fairtally.plans.applications import get_rewarded_applications
from fairtally.plans.details import build_application_details
from fairtally.plans.directory import bank_is_active, get_managers
from fairtally.plans.tasks import get_admitted_tasks
from fairtally.sources.warehouse import Source, Warehouse, open_warehouse

# Extra columns that this module requires on rewarded applications.
MILESTONE_COLUMNS = ("qr_id", "loan_apply_id")
CODE_MONTH_KEY = ("qr_id", "apply_year", "apply_month")


def get_milestone_codes(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return the channel and referral QR codes created during the campaign, with their ``kind`` and ``target``."""
    kind_by_label = {
        milestone.label: kind for kind, milestone in config.milestones.items()
    }
    target_by_label = {
        milestone.label: milestone.target for milestone in config.milestones.values()
    }
    label = col("label")
    qr_codes = warehouse["qr_codes"].filter(
        label.isin(*kind_by_label) & (col("c_time") >= config.campaign_start)
    )
    return qr_codes.select(
        col("id").alias("qr_id"),
        col("user_id").alias("owner_id"),
        col("name").alias("qr_name"),
        qr_label_name(label).alias("qr_label"),
        look_up(label, kind_by_label).alias("kind"),
        look_up(label, target_by_label).alias("target"),
    )


def _application_month_columns() -> dict[str, Column]:
    apply_date = col("applied_at").cast("date")
    return {"apply_year": year(apply_date), "apply_month": month(apply_date)}


def find_reached_milestones(
    rewarded: DataFrame, warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    """Return the application that reaches each QR code's monthly target. ``rewarded`` must start on a month boundary."""
    qr_applications = rewarded.join(
        get_milestone_codes(warehouse, config), "qr_id"
    ).withColumns(_application_month_columns())
    ranked = top_n_per_key(
        qr_applications,
        CODE_MONTH_KEY,
        ["applied_at", "task_id"],
        config.highest_target,
    )
    return ranked.filter(col("position") == col("target")).select(
        *CODE_MONTH_KEY,
        "kind",
        "manager_id",
        "task_id",
        "loan_apply_id",
        col("apply_date").alias("reached_on")
    )


def build_qr_month_report(
    rewarded: DataFrame, warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    """Build ``qr_month_report`` from the rewarded applications of the whole campaign."""
    owners = (
        get_managers(warehouse)
        .select(col("manager_id").alias("owner_id"), "manager_name", "account")
        .dropna()
    )
    qr_codes = get_milestone_codes(warehouse, config).join(owners, "owner_id")
    admitted_tasks = get_admitted_tasks(
        warehouse, config, col("loan_apply_time") >= config.campaign_start
    ).filter(bank_is_active(config))
    raw_counts = (
        admitted_tasks.withColumns(_application_month_columns())
        .groupBy("bank_name", *CODE_MONTH_KEY)
        .agg(count("*").alias("n_applications"))
    )
    distinct_count = count_distinct("loan_apply_id").alias("n_valid")
    valid_counts = (
        rewarded.withColumns(_application_month_columns())
        .groupBy(*CODE_MONTH_KEY)
        .agg(distinct_count)
    )
    monthly_counts = (
        raw_counts.join(qr_codes, "qr_id")
        .join(valid_counts, list(CODE_MONTH_KEY), "left")
        .fillna({"n_valid": 0})
    )
    return monthly_counts.select(
        "bank_name",
        "manager_name",
        "account",
        "qr_id",
        "qr_name",
        "qr_label",
        "apply_year",
        "apply_month",
        "n_applications",
        "n_valid",
        (col("n_valid") >= col("target")).alias("qualified"),
    )


def build_qr_month_applications(
    month_report: DataFrame,
    warehouse: Warehouse,
    config: CampaignConfig,
    details: DataFrame | None = None,
) -> DataFrame:
    """Join ``build_qr_month_report`` output to the campaign's application ``details``, computing them if omitted."""
    join_keys = ("bank_name", *CODE_MONTH_KEY)
    report_cols = (*join_keys, "qr_name", "qr_label", "qualified")
    application_cols = (
        "task_id",
        "customer_name",
        "id_card",
        "mobile",
        "marketing_manager",
        "lead_manager",
        "origin",
        "product_name",
        "apply_date",
        "state",
        "rec_amount",
    )
    if details is None:
        details = build_application_details(warehouse, config, config.since_start)
    details = details.join(
        get_milestone_codes(warehouse, config), "qr_id", "left_semi"
    ).select(*join_keys, *application_cols)
    return join_skewed_details(
        month_report.select(*report_cols), details, join_keys
    ).select(*report_cols, *application_cols)


def _get_all_rewarded_applications(
    warehouse: Warehouse, config: CampaignConfig
) -> DataFrame:
    return get_rewarded_applications(
        warehouse, config, config.since_start, *MILESTONE_COLUMNS
    )


def qr_milestones(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the application that reached the milestone, for each QR code and month that met its target."""
    warehouse = open_warehouse(spark, source)
    return find_reached_milestones(
        _get_all_rewarded_applications(warehouse, config), warehouse, config
    )


def qr_month_report(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Count raw and valid applications per channel or referral QR code and month, and flag qualifying months.

    The raw count is per active bank and does not validate applicants. The valid count spans all banks and counts
    distinct ``loan_apply_id`` values, so either count may be larger.
    """
    warehouse = open_warehouse(spark, source)
    return build_qr_month_report(
        _get_all_rewarded_applications(warehouse, config), warehouse, config
    )


def qr_month_qualified(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the ``qr_month_report`` rows that met their target."""
    return qr_month_report(spark, source, config).filter(col("qualified"))


def qr_month_unqualified(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the ``qr_month_report`` rows that missed their target, including those with no valid applications."""
    return qr_month_report(spark, source, config).filter(~col("qualified"))


def qr_month_applications(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the valid applications per QR code and month. A month with none gets one row with null details."""
    warehouse = open_warehouse(spark, source)
    return build_qr_month_applications(
        qr_month_report(spark, warehouse, config), warehouse, config
    )


def qr_qualified_applications(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the valid applications for each QR code and month that met its target."""
    warehouse = open_warehouse(spark, source)
    return build_qr_month_applications(
        qr_month_qualified(spark, warehouse, config), warehouse, config
    )


def qr_unqualified_applications(
    spark: SparkSession, source: Source, config: CampaignConfig = MONTHLY
) -> DataFrame:
    """Return the valid applications for each QR code and month that missed its target."""
    warehouse = open_warehouse(spark, source)
    return build_qr_month_applications(
        qr_month_unqualified(spark, warehouse, config), warehouse, config
    )
