"""Dated snapshots of the warehouse.

Later rows can change earlier scoring results, so reproducing a period's reports requires the input as of that date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from fairtally.config import WEEKLY, CampaignConfig
from fairtally.operators.joins import stacked
from fairtally.sources.schemas import TABLES
from fairtally.sources.store import NotPublishedError, StoreView, open_store
from fairtally.sources.warehouse import (
    DataFrameTables,
    Source,
    Warehouse,
    open_warehouse,
)

SNAPSHOTS = "snapshots"


def _missing_tables(store: StoreView, label: str) -> list[str]:
    return [table for table in TABLES if label not in store.labels(table)]


def open_snapshot(store: StoreView, label: str) -> Warehouse:
    """Open a snapshot as a source for any job. Raise ``NotPublishedError`` if a table is missing."""
    if missing := _missing_tables(store, label):
        raise NotPublishedError(
            f"the snapshot {label} is not complete: it lacks {', '.join(missing)}"
        )
    return DataFrameTables(
        store.spark, {table: store.read(table, label) for table in TABLES}
    )


def count_rows_and_nulls(warehouse: Warehouse) -> DataFrame:
    """Return row and null counts for every column of every table."""

    def profile_table(table: str) -> DataFrame:
        df = warehouse[table]
        counts = df.agg(
            count("*").alias("n_rows"),
            *[count(column).alias(column) for column in df.columns],
        )
        return counts.unpivot("n_rows", df.columns, "column_name", "n_filled").select(
            lit(table).alias("table_name"),
            "column_name",
            "n_rows",
            (col("n_rows") - col("n_filled")).alias("n_null"),
        )

    return stacked(map(profile_table, TABLES))


def warehouse_snapshot(
    spark: SparkSession,
    source: Source,
    config: CampaignConfig = WEEKLY,
    output: str | None = None,
) -> DataFrame:
    """Write a full snapshot of every table to ``<output>/snapshots`` and return its row and null counts.

    The snapshot is labelled with the period's end date. All tables are committed atomically, so they come from one
    run. A rerun rebuilds an interrupted snapshot from the current source and leaves a complete one unchanged.
    """
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, output, SNAPSHOTS)
    label = str(config.period.end)
    if _missing_tables(store, label):
        warehouse.verify(TABLES, every_column=True)
        with store.transaction() as transaction:
            transaction.put_all({table: warehouse[table] for table in TABLES}, label)
    return count_rows_and_nulls(open_snapshot(store, label)).select(
        lit(config.period.end).alias("snapshot_date"), "*"
    )
