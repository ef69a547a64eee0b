"""Bucketed storage for the largest tables, to avoid reshuffling them on every run of a campaign.

Tasks and applicants are co-bucketed by applicant ID, and both answer tables by survey ID. Each delivery adds one
file to every bucket, so a row is shuffled only once, at ingestion. A bucket is read by a single Spark task, which
adaptive query execution cannot split. Rows with hot or null keys therefore go to an unbucketed skew table,
``<table>_crowd``, and use regular joins and aggregations.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from fairtally.config import ConfigError
from fairtally.functions.checksums import fingerprint
from fairtally.operators.joins import stacked
from fairtally.sources.catalog import to_sql_literal
from fairtally.sources.store import (
    WHOLE_TABLE,
    ConflictError,
    NotPublishedError,
    Store,
    StoreView,
    Transaction,
    open_store,
)
from fairtally.sources.warehouse import (
    DataFrameTables,
    Source,
    Warehouse,
    open_warehouse,
)
from fairtally.workspace import run_concurrently

BUCKETED = "bucketed"
# Groups of co-bucketed tables, each mapping a table to its bucket key.
COBUCKETED_GROUPS = (
    {"loan_tasks": "customer_id", "applicants": "id"},
    {"survey_answers": "research_id", "photo_answers": "research_id"},
)
BUCKET_KEYS = {
    table: key for group in COBUCKETED_GROUPS for table, key in group.items()
}
_TABLES_WITH_IDS = ("loan_tasks", "applicants")
_MERGED_PREFIX = "merged-"


def _catalog_name(table: str, *folders: str) -> str:
    return f"bucketed_{table}_{fingerprint(*folders)[:16]}"


def _get_hot_keys(store: StoreView, table: str) -> list[int]:
    """Return the keys that are hot in ``table`` or any table co-bucketed with it."""
    group = next(group for group in COBUCKETED_GROUPS if table in group)
    return sorted(
        {
            key
            for member in group
            for key in store.progress.get(f"hot keys of {member}", ())
        }
    )


def _record_hot_keys(transaction: Transaction, table: str, rows: DataFrame) -> None:
    """Permanently mark a key as hot once it would fill over half a bucket of the table's largest delivery.

    With this threshold, each delivery of a table collects fewer than two keys per bucket to the driver.
    """
    progress = transaction.progress
    key = BUCKET_KEYS[table]
    max_rows = progress[f"most rows of {table}"] = max(
        progress.get(f"most rows of {table}", 0), rows.count()
    )
    hot_keys_df = (
        rows.groupBy(key)
        .count()
        .dropna()
        .filter(col("count") * 2 * progress["n_buckets"] > max_rows)
    )
    known_hot_keys = progress.get(f"hot keys of {table}", ())
    progress[f"hot keys of {table}"] = sorted(
        {*known_hot_keys, *(row[key] for row in hot_keys_df.collect())}
    )


def _read_deliveries(store: StoreView, table: str, labels: Sequence[str]) -> DataFrame:
    return store.read(table, *labels).unionByName(store.read(f"{table}_crowd", *labels))


def _register_unique_ids(
    transaction: Transaction, table: str, rows: DataFrame, label: str
) -> None:
    """Reject task or applicant IDs that exist in another delivery, as they would be double-counted.

    Each delivery's ID range is recorded, so deliveries that arrive in ID order need no scan of stored rows.
    """
    min_id, max_id = rows.agg(F.min("id"), F.max("id")).first()
    other_labels = [other for other in transaction.labels(table) if other != label]
    stored_ranges = transaction.progress.get(f"ids of {table}", {})
    ranges = transaction.progress[f"ids of {table}"] = {
        other: stored_ranges[other] for other in other_labels if other in stored_ranges
    }
    if min_id is None:
        return
    disjoint = {
        other for other, (low, high) in ranges.items() if high < min_id or max_id < low
    }
    if overlapping := [other for other in other_labels if other not in disjoint]:
        existing_df = _read_deliveries(transaction, table, overlapping).filter(
            col("id").between(min_id, max_id)
        )
        n_duplicates, min_duplicate_id = (
            rows.join(existing_df, "id", "left_semi")
            .agg(count("*"), F.min("id"))
            .first()
        )
        if n_duplicates:
            raise ConflictError(
                f"{n_duplicates} of the {table} in {label}, from id {min_duplicate_id} on, came in other deliveries"
            )
    ranges[label] = [min_id, max_id]


def _write_table_group(
    transaction: Transaction, delivery: Mapping[str, DataFrame], label: str
) -> None:
    checks = [
        partial(_record_hot_keys, transaction, *entry) for entry in delivery.items()
    ]
    checks += [
        partial(_register_unique_ids, transaction, *entry, label)
        for entry in delivery.items()
        if entry[0] in _TABLES_WITH_IDS
    ]
    run_concurrently(transaction.spark, checks)
    n_buckets = transaction.progress["n_buckets"]
    for table, df in delivery.items():
        key = BUCKET_KEYS[table]
        folder = transaction.new_part(table, df.schema, label)
        is_null_or_hot = col(key).isNull() | col(key).isin(
            _get_hot_keys(transaction, table)
        )
        transaction.put(f"{table}_crowd", df.filter(is_null_or_hot), label)
        writer = (
            df.filter(~is_null_or_hot)
            .repartition(n_buckets, key)
            .write.bucketBy(n_buckets, key)
            .sortBy(key)
        )
        # Bucketed writes require a catalog table. This one is external, so dropping it keeps the files.
        writer.format("parquet").option("path", folder).saveAsTable(
            staging_table := _catalog_name("draft", folder)
        )
        transaction.spark.sql(f"DROP TABLE {staging_table}")


def _write_delivery(
    transaction: Transaction, tables: Mapping[str, DataFrame], label: str
) -> None:
    groups = (
        {table: tables[table] for table in group if table in tables}
        for group in COBUCKETED_GROUPS
    )
    run_concurrently(
        transaction.spark,
        [
            partial(_write_table_group, transaction, group, label)
            for group in groups
            if group
        ],
    )


def bucket_tables(
    spark: SparkSession, source: Source, output: str, n_buckets: int
) -> StoreView:
    """Write the source's tasks, applicants and answers to ``<output>/bucketed``, replacing its contents.

    ``n_buckets`` is also the number of Spark tasks that will read a table, so aim for a few hundred MB of answers
    per bucket by the end of the campaign.
    """
    if n_buckets < 1:
        raise ConfigError("there has to be at least one bucket")
    warehouse = open_warehouse(spark, source)
    store = open_store(spark, output, BUCKETED)
    warehouse.verify(BUCKET_KEYS)
    with store.transaction() as transaction:
        for table in store.tables():
            transaction.withdraw(table, store.labels(table))
        transaction.progress.clear()
        transaction.progress["n_buckets"] = n_buckets
        _write_delivery(
            transaction, {table: warehouse[table] for table in BUCKET_KEYS}, WHOLE_TABLE
        )
    return store


def _open_buckets(spark: SparkSession, output: str) -> Store:
    store = open_store(spark, output, BUCKETED)
    if "n_buckets" not in store.progress:
        raise NotPublishedError(f"there are no buckets in {store.root}")
    return store


def add_to_buckets(
    spark: SparkSession, delivery: Mapping[str, DataFrame], output: str, name: str
) -> StoreView:
    """Atomically append rows to any of the bucketed tables, without rewriting existing rows.

    Answers have no unique ID, so a delivery is identified by its ``name``: reusing a name replaces the previous
    version. A delivery that shares a task or applicant ID with another delivery is rejected.
    """
    if unsupported_tables := delivery.keys() - BUCKET_KEYS.keys():
        raise ConfigError(
            f"{', '.join(sorted(unsupported_tables))} cannot be kept in buckets"
        )
    if name == WHOLE_TABLE:
        raise ConfigError(
            f"{name!r} names the rows that were bucketed first; call the delivery otherwise"
        )
    if name.startswith(_MERGED_PREFIX):
        raise ConfigError(
            f"names that start with {_MERGED_PREFIX!r} are kept for compacted deliveries"
        )
    tables = DataFrameTables(spark, delivery)
    store = _open_buckets(spark, output)
    if name in store.progress.get("merged deliveries", ()):
        raise ConflictError(
            f"{name} has been compacted with other deliveries and can no longer be replaced"
        )
    tables.verify(delivery)
    with store.transaction() as transaction:
        _write_delivery(transaction, {table: tables[table] for table in delivery}, name)
    return store


def compact_buckets(spark: SparkSession, output: str) -> StoreView:
    """Merge the deliveries added since the last compaction into a single delivery with one file per bucket.

    Older data is left untouched, so no row is rewritten twice. The merged deliveries can no longer be replaced.
    """
    store = _open_buckets(spark, output)
    names = {name for table in BUCKET_KEYS for name in store.labels(table)}
    names = {
        name
        for name in names
        if name != WHOLE_TABLE and not name.startswith(_MERGED_PREFIX)
    }
    if len(names) > 1:
        with store.transaction() as transaction:
            merged = sorted([*store.progress.get("merged deliveries", ()), *names])
            tables = {}
            for table in BUCKET_KEYS:
                if labels := sorted(names.intersection(store.labels(table))):
                    tables[table] = _read_deliveries(store, table, labels)
                    transaction.withdraw(table, labels)
                    transaction.withdraw(f"{table}_crowd", labels)
            _write_delivery(transaction, tables, f"{_MERGED_PREFIX}{len(merged):06d}")
            transaction.progress["merged deliveries"] = merged
    return store


def _read_buckets(store: StoreView, table: str) -> DataFrame:
    """Register and read the table, one partition per delivery. Spark gets bucket metadata only from a catalog."""
    spark = store.spark
    key = BUCKET_KEYS[table]
    schema = store.schema(table)
    folders = {label: store.locate(table, label) for label in store.labels(table)}
    name = _catalog_name(table, *folders.values())
    location = to_sql_literal(f"{store.root}/_catalog/{table}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.toDDL()}, delivery string) USING parquet "
        f"PARTITIONED BY (delivery) CLUSTERED BY ({key}) SORTED BY ({key}) "
        f"INTO {store.progress['n_buckets']} BUCKETS LOCATION {location}"
    )
    partitions = (
        f"PARTITION (delivery = '{label}') LOCATION {to_sql_literal(folder)}"
        for label, folder in folders.items()
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partitions)}")
    return spark.table(name).drop("delivery")


def _sides(store: StoreView, table: str) -> tuple[DataFrame, DataFrame]:
    """Return a table's bucketed rows and skewed rows. Rows bucketed before their key became hot count as skewed."""
    bucketed_df = _read_buckets(store, table)
    skewed_df = store.read(f"{table}_crowd")
    if all(store.labels(other) == [WHOLE_TABLE] for other in BUCKET_KEYS):
        return bucketed_df, skewed_df
    is_hot = col(BUCKET_KEYS[table]).isin(_get_hot_keys(store, table))
    return bucketed_df.filter(~is_hot), skewed_df.unionByName(
        bucketed_df.filter(is_hot)
    )


class BucketedTables(DataFrameTables):
    """The bucketed tables, including their skewed rows, with a fallback warehouse for all other tables."""

    def __init__(self, store: StoreView, fallback: Warehouse) -> None:
        self._sides = {table: _sides(store, table) for table in BUCKET_KEYS}
        super().__init__(
            store.spark,
            {table: stacked(shards) for table, shards in self._sides.items()},
            fallback,
        )

    def shards(self, *tables: str) -> list[Warehouse]:
        if not any(group.keys() >= set(tables) for group in COBUCKETED_GROUPS):
            return [self]
        return [
            self.replacing(**dict(zip(tables, shard)))
            for shard in zip(*(self._sides[table] for table in tables))
        ]
