"""Incremental phone cooldown state, loaded by month, that tracks when each customer can next earn points.

Only the earliest application of a day can pass the cooldown, so the state stores that application and a count
per customer and day. Late-arriving rows in any month are merged by replaying those daily entries. Loaded
applications are also stored by month to distinguish new rows from those already counted.

A task missing from the input is treated as archived rather than deleted and keeps its loaded values.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    date_add,
    element_at,
    inline,
    lit,
    size,
    transform,
)

from fairtally.config import WEEKLY, CampaignConfig, Period
from fairtally.functions.times import during, month_start
from fairtally.operators.cooldown import TICK
from fairtally.operators.joins import (
    symmetric_difference,
    join_summary,
    build_bloom_filter,
)
from fairtally.plans.applications import application_cooldown, applications
from fairtally.plans.tasks import CUSTOMER_KEYS, TASK_TABLES
from fairtally.sources.files import scratch_folder
from fairtally.sources.keyed import KeyedTable
from fairtally.sources.store import Store, StoreView, open_store
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize

STATE_TABLE = KeyedTable(
    "cooldown_state",
    "bank_id bigint, mobile string, n_seen bigint, n_kept bigint, last_kept_task_id bigint, last_kept_date date, "
    "next_eligible_date date, days array<struct<applied_at: timestamp_ntz, task_id: bigint, n_seen: bigint>>",
    keys=CUSTOMER_KEYS["mobile"],
)
LOADED_APPLICATIONS_TABLE = "loaded_applications"
_LOADED_COLUMNS = (*STATE_TABLE.keys, "applied_at", "task_id")
_MAX_STATE_PARTS = 16


def list_loaded_months(store: StoreView) -> list[date]:
    """Return the first day of each loaded month, oldest first."""
    return list(map(date.fromisoformat, store.labels(LOADED_APPLICATIONS_TABLE)))


def _compute_state(df: DataFrame, config: CampaignConfig) -> DataFrame:
    """Compute the cooldown state per customer. Each input row represents ``n_seen`` applications on one day."""
    cooldown = application_cooldown(config)
    daily_candidates = cooldown.candidates(
        df, STATE_TABLE.keys, n_that_day=F.sum("n_seen")
    )
    daily_candidates = daily_candidates.drop("n_seen").withColumnRenamed(
        "n_that_day", "n_seen"
    )
    last_kept = element_at("kept", -1)
    last_kept_date = last_kept["applied_at"].cast("date")
    return cooldown.timelines(daily_candidates, STATE_TABLE.keys).select(
        *STATE_TABLE.keys,
        aggregate(
            "entries.n_seen", lit(0).cast("long"), lambda total, n: total + n
        ).alias("n_seen"),
        size("kept").cast("long").alias("n_kept"),
        last_kept["task_id"].alias("last_kept_task_id"),
        last_kept_date.alias("last_kept_date"),
        date_add(last_kept_date, config.cooldown_days).alias("next_eligible_date"),
        transform("entries", lambda entry: entry.dropFields(TICK)).alias("days"),
    )


def _explode_days(state: DataFrame) -> DataFrame:
    return state.select(*STATE_TABLE.keys, inline("days"))


def _load(
    store: Store, changes: DataFrame, month: date, config: CampaignConfig
) -> None:
    """Commit one month of ``symmetric_difference`` changes, recomputing state only for the affected customers."""
    label, is_removed = str(month), col("removed")
    customers = changes.select(*STATE_TABLE.keys).distinct()
    with store.transaction() as transaction:
        month_df = changes.filter(~is_removed).select(*_LOADED_COLUMNS)
        if label in store.labels(LOADED_APPLICATIONS_TABLE):
            month_df = (
                store.read(LOADED_APPLICATIONS_TABLE, label)
                .join(changes.filter(is_removed), "task_id", "left_anti")
                .unionByName(month_df)
            )
        month_df = transaction.put(
            LOADED_APPLICATIONS_TABLE, month_df.select(*_LOADED_COLUMNS), label
        )
        previous_state = materialize(STATE_TABLE.read(store, matching=customers))
        other_months = _explode_days(previous_state).filter(
            ~during(col("applied_at"), Period.month_of(month))
        )
        this_month = join_summary(
            month_df, customers, STATE_TABLE.keys, "left_semi"
        ).withColumn("n_seen", lit(1))
        STATE_TABLE.replace(
            transaction,
            previous_state,
            _compute_state(other_months.unionByName(this_month), config),
        )
        transaction.progress["cooldown_days"] = config.cooldown_days


def load_applications(
    store: Store,
    tasks: DataFrame,
    config: CampaignConfig,
    source_tasks: DataFrame | None = None,
    through: date | None = None,
) -> None:
    """Upsert the applications in ``tasks``, one commit per month, up to and including the month of ``through``.

    The input may cover any full or partial months. Previously loaded rows have no effect unless their values changed.
    ``source_tasks`` holds the ``task_id`` of every task evaluated; any that were loaded but are absent from ``tasks``
    no longer qualify and are retracted. If the cooldown length changed, all customers are recomputed first.
    """
    if (
        store.progress.get("cooldown_days", config.cooldown_days)
        != config.cooldown_days
    ):
        with store.transaction() as transaction:
            STATE_TABLE.upsert(
                transaction,
                _compute_state(_explode_days(STATE_TABLE.read(store)), config),
            )
            transaction.progress["cooldown_days"] = config.cooldown_days

    tasks = tasks.select(*_LOADED_COLUMNS)
    changes = tasks.withColumn("removed", lit(False))
    if list_loaded_months(store):
        ids = (tasks if source_tasks is None else source_tasks).select("task_id")
        existing = build_bloom_filter(ids, "task_id")(
            store.read(LOADED_APPLICATIONS_TABLE)
        ).join(ids, "task_id", "left_semi")
        changes = symmetric_difference(existing.select(*_LOADED_COLUMNS), tasks)
    changes = changes.withColumn("month", month_start(col("applied_at")))

    # Stage the changes by month so the joins run once and each load reads only its own partition.
    with scratch_folder(store.spark, "months") as scratch:
        changes.write.partitionBy("month").parquet(scratch.locate("changes"))
        changes = store.spark.read.schema(changes.schema).parquet(
            scratch.locate("changes")
        )
        for (month,) in sorted(changes.select("month").distinct().collect()):
            if month <= (through or month):
                _load(store, changes.filter(col("month") == month), month, config)
    STATE_TABLE.compact(store, _MAX_STATE_PARTS)


def cooldown_state_incremental(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge source tasks into ``<output>/cooldown_state``, up to the month of ``through``, and return the state.

    The result matches a full recompute over the latest version of every task ever supplied. Each month
    is committed separately, so a restart resumes at the first uncommitted month.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.verify(TASK_TABLES)
    store = open_store(spark, output, "cooldown_state")
    source_tasks = warehouse["loan_tasks"].withColumnRenamed("id", "task_id")
    load_applications(
        store, applications(warehouse, config), config, source_tasks, through
    )
    return STATE_TABLE.read(store).drop("days")
