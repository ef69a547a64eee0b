"""Expose published reports as catalog tables, so consumers can query them without the store API.

A report is an external table partitioned by ``period_end``, and each partition points to the current folder for
its period. Updating that location is an atomic catalog operation, so a reader sees either the old rows or the new
ones, never both, and no file is moved or deleted.
"""

import re
from collections.abc import Collection, Iterable

from fairtally.config import ConfigError
from fairtally.sources.store import ConflictError, StoreView


def to_sql_literal(text: str) -> str:
    """Quote and escape ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def register_reports(
    store: StoreView,
    database: str,
    reports: Iterable[str],
    switch: Collection[str] | None = None,
) -> None:
    """Idempotently register every period of a store's ``reports`` as a partition of ``database.<report>``.

    Existing partitions are repointed to their current folders: all by default, or only those whose period end date
    is in ``switch``. Raises ``ConflictError`` if a table of the same name is not backed by this store.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ConfigError(f"{database!r} is no plain database name")
    spark = store.spark
    table_comment = f"Published in {store.root}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {to_sql_literal(f'{store.root}/_catalog')}"
    )
    for report in reports:
        table = f"{database}.{report}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({store.schema(report).toDDL()}, period_end date) USING parquet "
            f"PARTITIONED BY (period_end) LOCATION {to_sql_literal(f'{store.root}/_catalog/{report}')} "
            f"COMMENT {to_sql_literal(table_comment)}"
        )
        if spark.catalog.getTable(table).description != table_comment:
            raise ConflictError(
                f"{table} exists and does not show {store.root}; use another database"
            )
        for label in store.labels(report):
            partition = f"PARTITION (period_end = DATE '{label}')"
            folder = to_sql_literal(store.locate(report, label))
            spark.sql(
                f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION {folder}"
            )
            if switch is None or label in switch:
                spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION {folder}")
        spark.catalog.refreshTable(table)
