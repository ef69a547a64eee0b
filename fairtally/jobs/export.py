"""Export each bank's filing audit as CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.operators.joins import join_summary
from fairtally.plans.audits import filing_audit
from fairtally.plans.directory import get_active_banks
from fairtally.sources.sheets import read_sheets, write_sheets
from fairtally.sources.store import StoreView, open_store
from fairtally.sources.warehouse import Source, open_warehouse
from fairtally.workspace import materialize

EXPORT_TABLE = "filing_audit"


def read_export(store: StoreView, label: str) -> DataFrame:
    """Read the exported audit for the period ending on ``label``, using its original schema."""
    return read_sheets(
        store.spark, store.locate(EXPORT_TABLE, label), store.schema(EXPORT_TABLE)
    )


def _has_same_rows(left: DataFrame, right: DataFrame) -> bool:
    return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()


def _with_partition_columns(audit: DataFrame, banks: DataFrame) -> DataFrame:
    bank_partitions = banks.groupBy("bank_name").agg(
        F.min("bank_id").cast("string").alias("bank")
    )
    bank = coalesce("bank", lit("unnamed"))
    validity = when(col("is_valid"), "valid").otherwise("invalid")
    return join_summary(audit, bank_partitions, ["bank_name"]).withColumns(
        {"bank": bank, "side": validity}
    )


def audit_csv_export(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Publish the period's filing audit to ``<output>/exports`` and return its main columns as read back.

    Output is partitioned into ``bank=<id>/side=valid`` and ``side=invalid``. Paths use ids because some file
    systems do not support Chinese names. Banks with the same name share the lowest id's partition, and rows with no
    bank name go to ``bank=unnamed``. A rerun publishes only if the rows changed. Each export goes to a new folder
    and old ones are retained, so distribute the folder named in ``_current/filing_audit/<period end>.txt``.
    """
    warehouse = open_warehouse(spark, source)
    warehouse.verify(["filings", "managers", "banks"])
    store = open_store(spark, output, "exports")
    audit = filing_audit(spark, warehouse, config)

    with store.transaction() as transaction:
        label = transaction.label_for(config.period)
        export_exists = label in store.labels(EXPORT_TABLE)
        if export_exists:
            audit = materialize(audit)
        if not (export_exists and _has_same_rows(audit, read_export(store, label))):
            export_df = _with_partition_columns(
                audit, get_active_banks(warehouse, config)
            )
            write_sheets(
                export_df,
                transaction.new_part(EXPORT_TABLE, audit.schema, label),
                split_by=["bank", "side"],
            )

    return read_export(store, label).select(
        "filing_id",
        "bank_name",
        "is_valid",
        "manager_name",
        "account",
        "customer_name",
        "created_at",
        "season",
        "phone",
        "address",
        "spacing_ok",
    )
