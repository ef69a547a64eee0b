"""The base fact table. A task is a loan application together with its credit survey."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.labels import origin_name, qr_label_name, survey_status_name
from fairtally.functions.times import during, on_or_before_end, whole_seconds
from fairtally.operators.cooldown import IS_SINGLETON, mark_singletons
from fairtally.operators.joins import (
    left_join_salting_nulls,
    build_bloom_filter,
    stacked,
)
from fairtally.plans.directory import (
    CONTACT_COLUMNS,
    get_village_banks,
    with_manager_name,
)
from fairtally.sources.schemas import NO_BANK
from fairtally.sources.warehouse import (
    APPLIED,
    FINISHED,
    Source,
    Warehouse,
    open_warehouse,
)
from fairtally.workspace import materialize

TASK_TABLES = ("loan_tasks", "applicants", "qr_codes", "banks")
# The two keys that identify a returning customer within a bank, in the order scoring applies them.
CUSTOMER_KEYS = {"mobile": ("bank_id", "mobile"), "id_card": ("bank_id", "id_card")}

# Map source key and timestamp columns to the names used downstream.
_KEY_ALIASES = {
    "id": "task_id",
    "user_id": "task_manager_id",
    "a_user_id": "lead_id",
    "qrcode": "qr_id",
    "customer_id": "applicant_id",
    "bank_pro_id": "product_id",
}
_TIMESTAMP_ALIASES = {
    "loan_apply_time": "applied_at",
    "research_apply_time": "started_at",
    "research_over_time": "finished_at",
}


def _combine_conditions(condition: Column, extra_condition: Column | None) -> Column:
    return condition if extra_condition is None else condition & extra_condition


def get_applied_tasks(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column | None = None
) -> DataFrame:
    """Return tasks in any state at village banks since the lookback start, with timestamps in whole seconds.

    ``predicate`` is an additional filter on the source columns, so it can be pushed down to the scan.
    """
    in_lookback = col("loan_apply_time") >= config.lookback_start
    tasks = warehouse.around(Period(config.lookback_start))["loan_tasks"].filter(
        _combine_conditions(in_lookback, predicate)
    )
    timestamp_cols = {
        alias: whole_seconds(col(source_col))
        for source_col, alias in _TIMESTAMP_ALIASES.items()
    }
    renamed = (
        tasks.withColumns(timestamp_cols)
        .drop(*_TIMESTAMP_ALIASES)
        .withColumnsRenamed(_KEY_ALIASES)
    )
    return renamed.join(get_village_banks(warehouse, config), "bank_id")


def get_admitted_tasks(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column | None = None
) -> DataFrame:
    """Return ``get_applied_tasks`` filtered to the admitted state."""
    return get_applied_tasks(
        warehouse,
        config,
        _combine_conditions(col("m_state") == config.admitted_state, predicate),
    )


def get_applicant_details(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Return each ``applicant_id`` with its raw ID card and phone. ``is_eligible`` flags non-test customers."""
    is_eligible = (~col("name").contains(config.test_marker)).alias("is_eligible")
    return warehouse["applicants"].select(
        col("id").alias("applicant_id"), *CONTACT_COLUMNS, is_eligible
    )


def has_valid_bank() -> Column:
    return col("bank_id") != NO_BANK


def get_tasks_with_customers(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column | None = None
) -> DataFrame:
    """Inner join ``get_applied_tasks`` to applicants, adding their raw ID card and phone.

    ``is_eligible`` flags tasks with a non-test customer and a valid bank.
    """
    tasks = stacked(
        get_applied_tasks(shard, config, predicate).join(
            get_applicant_details(shard, config), "applicant_id"
        )
        for shard in warehouse.shards("loan_tasks", "applicants")
    )
    return tasks.withColumn("is_eligible", col("is_eligible") & has_valid_bank())


def get_admitted_customer_tasks(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column | None = None
) -> DataFrame:
    """Return ``get_tasks_with_customers`` filtered to the admitted state."""
    return get_tasks_with_customers(
        warehouse,
        config,
        _combine_conditions(col("m_state") == config.admitted_state, predicate),
    )


def get_eligible_tasks(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column | None = None
) -> DataFrame:
    """Return admitted tasks of non-test customers at valid banks, with the customer's contact columns."""
    return get_admitted_customer_tasks(warehouse, config, predicate).filter(
        "is_eligible"
    )


def marketing_manager() -> Column:
    """Return the attributed manager: the QR code's ``owner_id`` if one was scanned, otherwise the task's manager.

    An unknown or ownerless QR code yields null, with no fallback to the task's manager.
    """
    return when(col("qr_id").isNull(), col("task_manager_id")).otherwise(
        col("owner_id")
    )


def with_manager_attribution(tasks: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the ``marketing_manager`` as ``manager_id``, and the scanned QR code's name and label."""
    aliases = {"id": "qr_id", "user_id": "owner_id", "name": "qr_name"}
    qr_codes = (
        warehouse["qr_codes"].select(*aliases, "label").withColumnsRenamed(aliases)
    )
    return left_join_salting_nulls(
        tasks, qr_codes, "qr_id", spread="task_id"
    ).withColumn("manager_id", marketing_manager())


def build_task_history(
    warehouse: Warehouse, config: CampaignConfig, period: Period
) -> DataFrame:
    """Materialize a narrow projection of admitted customer tasks submitted or finished by the end of ``period``.

    The result includes manager attribution and is passed to each rule as ``tasks`` so the joins run only once.
    If ``period`` has an end, customers that cannot affect its tasks are filtered out.
    """
    predicate = on_or_before_end(col("loan_apply_time"), period) | on_or_before_end(
        col("research_over_time"), period
    )
    tasks = with_manager_attribution(
        get_admitted_customer_tasks(warehouse, config, predicate), warehouse
    )
    key_cols = (
        "task_id",
        "bank_id",
        "manager_id",
        "lead_id",
        "qr_id",
        "loan_apply_id",
        "research_apply_id",
    )
    history = materialize(
        tasks.select(
            *key_cols,
            *CONTACT_COLUMNS,
            *_TIMESTAMP_ALIASES.values(),
            "bank_name",
            "is_eligible"
        )
    )
    return (
        history
        if period.end is None
        else materialize(_filter_relevant_tasks(history, period))
    )


def _filter_relevant_tasks(history: DataFrame, period: Period) -> DataFrame:
    """Return a superset of the tasks needed to evaluate cooldowns for those submitted or finished in ``period``.

    A task can be blocked by any task with the same ID card that passes its own phone cooldown.
    """
    period_tasks = history.filter(
        during(col("applied_at"), period) | during(col("finished_at"), period)
    )
    return build_bloom_filter(
        build_bloom_filter(period_tasks, "id_card")(history), "mobile"
    )(history)


def build_marked_history(warehouse: Warehouse, config: CampaignConfig) -> DataFrame:
    """Build the full history of eligible tasks, with ``IS_SINGLETON`` flagging customers that have only one task.

    When passed as ``tasks``, singleton rows skip the cooldown cascade shuffles for both applications and surveys.
    """
    history = build_task_history(warehouse, config, config.since_start).filter(
        "is_eligible"
    )
    return materialize(
        mark_singletons(
            history.drop("bank_name", "loan_apply_id"),
            CUSTOMER_KEYS.values(),
            "task_id",
        )
    )


def get_marker_columns(tasks: DataFrame | None) -> list[str]:
    """Return the columns a rule must pass through to its cooldown if ``tasks`` comes from ``build_marked_history``."""
    return [IS_SINGLETON] if tasks is not None and IS_SINGLETON in tasks.columns else []


def _particulars(
    warehouse: Warehouse, config: CampaignConfig, predicate: Column
) -> DataFrame:
    products = warehouse["loan_products"].withColumnsRenamed(
        {"id": "product_id", "name": "product_name"}
    )
    tasks = with_manager_attribution(
        get_admitted_tasks(warehouse, config, predicate), warehouse
    ).join(products, "product_id", "left")
    return with_manager_name(tasks, warehouse, "lead_id", "lead_manager")


def build_task_details(
    warehouse: Warehouse, config: CampaignConfig, period: Period
) -> DataFrame:
    """Materialize admitted tasks submitted or finished in ``period`` with their bank, QR code, product and lead manager.

    The result is passed as ``particulars`` to each report that shows task details, so the lookup joins run only once.
    """
    tasks = _particulars(
        warehouse, config, during(col(APPLIED), period) | during(col(FINISHED), period)
    )
    key_cols = ("task_id", "manager_id", "task_manager_id", "qr_id", "loan_apply_id")
    name_cols = (
        "bank_name",
        "customer_name",
        "lead_manager",
        "qr_name",
        "product_name",
    )
    timestamp_cols = (
        col(_TIMESTAMP_ALIASES[source_col]).alias(source_col)
        for source_col in (APPLIED, FINISHED)
    )
    attribute_cols = ("applied_at", "label", "m_state", "rec_amount", "research_status")
    return materialize(
        tasks.select(*key_cols, *name_cols, *timestamp_cols, *attribute_cols)
    )


def get_enriched_tasks(
    warehouse: Warehouse,
    config: CampaignConfig,
    predicate: Column,
    marketing_key: str = "manager_id",
    particulars: DataFrame | None = None,
) -> DataFrame:
    """Return the reporting columns for admitted tasks that match ``predicate``, keyed by ``task_id``.

    The rules run on a narrow projection of the full history; these wide rows are joined to their output.
    If ``predicate`` is limited to one period, pass that period's ``build_task_details`` as ``particulars`` to reuse it.
    """
    tasks = (
        _particulars(warehouse, config, predicate)
        if particulars is None
        else particulars.filter(predicate)
    )
    return with_manager_name(
        tasks, warehouse, marketing_key, "marketing_manager"
    ).select(
        "task_id",
        "bank_name",
        "customer_name",
        "marketing_manager",
        "lead_manager",
        origin_name(col("qr_id")).alias("origin"),
        "qr_id",
        "qr_name",
        qr_label_name(col("label")).alias("qr_label"),
        "product_name",
        "loan_apply_id",
        col("applied_at").cast("date").alias("apply_date"),
        col("m_state").alias("state"),
        "rec_amount",
        "research_status",
        survey_status_name(col("research_status")).alias("status"),
    )


def eligible_tasks(
    spark: SparkSession, source: Source, config: CampaignConfig = WEEKLY
) -> DataFrame:
    """Return admitted applications of non-test customers at village banks, each attributed to its marketing manager."""
    warehouse = open_warehouse(spark, source)
    return with_manager_attribution(
        get_eligible_tasks(warehouse, config), warehouse
    ).select(
        "task_id",
        "bank_id",
        "bank_name",
        "manager_id",
        "lead_id",
        "qr_id",
        "mobile",
        "id_card",
        "applied_at",
        "started_at",
        "finished_at",
    )
