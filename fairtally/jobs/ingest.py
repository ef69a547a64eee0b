"""Ingest deliveries of tasks and filings into tables partitioned by day.

Loads are append-only: a delivery adds files to every partition it has rows for, however old. Late-arriving rows
therefore accumulate as small files in each partition, which ``compact_days`` merges.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fairtally.operators.joins import stacked
from fairtally.sources.daily import DATED_TABLES, partition_dates, read_daily_partitions
from fairtally.sources.schemas import SchemaError
from fairtally.sources.store import (
    NotPublishedError,
    StoreView,
    Transaction,
    open_store,
)
from fairtally.sources.warehouse import DataFrameTables
from fairtally.workspace import run_concurrently

DAILY = "daily"
_SMALL_DELIVERY_ROWS = 1_000_000


def _repartition_for_write(
    rows: DataFrame, partition_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by the partition columns, using a rebalance hint on large inputs to split skewed partitions.

    Small inputs use a fixed partition count, because rebalancing them would leave a single task writing every file.
    """
    if row_count <= _SMALL_DELIVERY_ROWS:
        return rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
        )
    return rows.hint("rebalance", *partition_cols)


def _append_new_rows(
    transaction: Transaction, table: str, rows: DataFrame, label: str
) -> None:
    """Append the rows whose ids are not already in the table.

    Each delivery's id range is recorded, so in-order deliveries skip the anti-join against existing rows.
    """
    min_id, max_id, row_count = rows.agg(F.min("id"), F.max("id"), count("*")).first()
    if min_id is None:
        return
    id_ranges = transaction.progress.setdefault(f"ids of {table}", {})
    if overlapping_labels := [
        existing_label
        for existing_label, (low, high) in id_ranges.items()
        if low <= max_id and min_id <= high
    ]:
        existing_df = read_daily_partitions(
            transaction, table, *overlapping_labels
        ).filter(col("id").between(min_id, max_id))
        rows = rows.join(existing_df, "id", "left_anti")
        if rows.isEmpty():
            return
    partition_exprs = partition_dates(table)
    transaction.put_partitioned(
        table,
        _repartition_for_write(
            rows.withColumns(partition_exprs), list(partition_exprs), row_count
        ),
        list(partition_exprs),
        label,
    )
    id_ranges[label] = [min_id, max_id]


def _compact_deliveries(transaction: Transaction, table: str) -> None:
    """Merge the table's uncompacted deliveries into a single part.

    Uncompacted deliveries are labelled with their sequence number, and compacted parts with ``<first>-<last>``.
    """
    delivery_labels = [label for label in transaction.labels(table) if label.isdigit()]
    if len(delivery_labels) > 1:
        deliveries_df = read_daily_partitions(transaction, table, *delivery_labels)
        partition_cols = list(partition_dates(table))
        compacted_label = f"{delivery_labels[0]}-{delivery_labels[-1]}"
        id_ranges = transaction.progress[f"ids of {table}"]
        transaction.put_partitioned(
            table,
            _repartition_for_write(
                deliveries_df, partition_cols, deliveries_df.count()
            ),
            partition_cols,
            compacted_label,
        )
        transaction.withdraw(table, delivery_labels)
        min_ids, max_ids = zip(*map(id_ranges.pop, delivery_labels))
        id_ranges[compacted_label] = [min(min_ids), max(max_ids)]


def day_totals(store: StoreView) -> DataFrame:
    """Return the row count and the minimum and maximum id for each table and day."""
    id_dfs = (
        read_daily_partitions(store, table).select(
            lit(table).alias("table_name"), "day", "id"
        )
        for table in DATED_TABLES
    )
    return (
        stacked(id_dfs)
        .groupBy("table_name", "day")
        .agg(
            count("*").alias("n_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )


def load_delivery(
    spark: SparkSession, delivery: Mapping[str, DataFrame], output: str
) -> StoreView:
    """Atomically append a delivery of ``loan_tasks``, ``filings`` or both to ``<output>/daily``.

    Rows are stored unchanged; those without a parseable timestamp go to the null day partition. The load is
    idempotent: rows whose id already exists are skipped, so deliveries can overlap, arrive twice or all be
    replayed after an interruption.
    """
    if unsupported_tables := delivery.keys() - set(DATED_TABLES):
        raise SchemaError(
            f"{', '.join(sorted(unsupported_tables))} cannot be kept by day"
        )
    tables = DataFrameTables(spark, delivery)
    store = open_store(spark, output, DAILY)
    tables.verify(delivery, every_column=True)
    with store.transaction() as transaction:
        delivery_number = transaction.progress.setdefault("deliveries", 0) + 1
        load_jobs = [
            partial(
                _append_new_rows,
                transaction,
                table,
                tables[table],
                f"{delivery_number:06d}",
            )
            for table in delivery
        ]
        run_concurrently(spark, load_jobs)
        if transaction.made:
            transaction.progress["deliveries"] = delivery_number
    return store


def compact_days(spark: SparkSession, output: str) -> StoreView:
    """Merge the deliveries loaded since the last compaction into a single part, partitioned by day.

    Previously compacted data is left in place, so no row is rewritten twice. Readers are unaffected. If a load and
    a compaction run concurrently, the later one fails and can be retried.
    """
    store = open_store(spark, output, DAILY)
    if "deliveries" not in store.progress:
        raise NotPublishedError(f"no delivery has been loaded into {store.root}")
    with store.transaction() as transaction:
        run_concurrently(
            spark,
            [
                partial(_compact_deliveries, transaction, table)
                for table in DATED_TABLES
            ],
        )
    return store
