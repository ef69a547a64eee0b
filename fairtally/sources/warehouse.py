"""Input table sources: a Parquet folder, a Spark catalog, or existing DataFrames."""

import copy
import os
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from fairtally.config import Period
from fairtally.sources.schemas import (
    SCHEMAS,
    SchemaError,
    conform_to_schema,
    convert_types,
    require_columns,
    find_schema_errors,
)
from fairtally.workspace import run_concurrently

# Timestamp columns used to assign a task to a period.
APPLIED = "loan_apply_time"
FINISHED = "research_over_time"


@contextmanager
def _translate_missing_table_error(table: str, place: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise SchemaError(
                f"the table {table} is missing: there is no {place}"
            ) from error
        raise


class Warehouse(ABC):
    """Input tables by name. ``warehouse["filings"]`` returns exactly the declared columns or raises ``SchemaError``."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        # List each table's files only once so that all reports in a run see the same rows.
        if table not in self._opened:
            self._opened.setdefault(table, self._open(table))
        return self._opened[table]

    def verify(self, tables: Iterable[str], every_column: bool = False) -> None:
        """Validate ``tables``, raising a single ``SchemaError`` that lists every missing or mistyped column."""

        def validate_table(table: str) -> list[str]:
            return find_schema_errors(table, self.as_stored(table), every_column)

        errors_per_table = run_concurrently(
            self.spark, [partial(validate_table, table) for table in tables]
        )
        if errors := [
            error for table_errors in errors_per_table for error in table_errors
        ]:
            raise SchemaError("; ".join(errors))

    def replacing(self, **tables: DataFrame) -> "Warehouse":
        """Return a warehouse with the given tables overridden, e.g. by a stream or a separately maintained roster."""
        return DataFrameTables(self.spark, tables, fallback=self)

    def around(self, period: Period, time_column: str = APPLIED) -> "Warehouse":
        """Return a warehouse with at least the filings created in ``period`` and the tasks with ``time_column`` in it.

        Sources partitioned by day prune the other partitions. Callers must still apply their own filter.
        """
        return self

    def shards(self, *tables: str) -> list["Warehouse"]:
        """Split ``tables`` into shards such that rows with the same join key are in the same shard.

        Joining or aggregating shard by shard lets Spark use each shard's physical layout.
        """
        return [self]

    @abstractmethod
    def as_stored(self, table: str) -> DataFrame:
        """Return the table with its source columns."""

    def _open(self, table: str) -> DataFrame:
        return conform_to_schema(table, self.as_stored(table))


class ParquetFolder(Warehouse):
    """A folder that stores each table as a Parquet file or folder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str | os.PathLike) -> None:
        super().__init__(spark)
        self._folder = os.fspath(folder).rstrip("/")
        self._listed: dict[str, DataFrame] = {}

    def as_stored(self, table: str) -> DataFrame:
        if table not in self._listed:
            path = f"{self._folder}/{table}.parquet"
            with _translate_missing_table_error(table, path):
                self._listed.setdefault(table, self.spark.read.parquet(path))
        return self._listed[table]


class CatalogTables(Warehouse):
    """Tables or views in the session's catalog (e.g. a Hive metastore), refreshed before they are read.

    A table name resolves to ``names[table]`` if present, and otherwise is prefixed with ``prefix`` (e.g. ``"sales."``).
    Timestamps and IDs stored as strings are cast to their declared types.

    Two inputs may each be split across two catalog tables. If ``survey_questions`` has no ``group_enable`` column, it
    is true where any matching row of ``question_groups`` (``version_id``, ``group_id``, ``enable``) is enabled. If
    ``exemptions`` has no ``group_id`` column, it is unioned with ``group_exemptions`` (``id``, ``task_id``, ``group_id``).
    """

    def __init__(
        self,
        spark: SparkSession,
        prefix: str = "",
        names: Mapping[str, str] | None = None,
    ) -> None:
        super().__init__(spark)
        self._prefix = prefix
        self._names = dict(names or {})

    def as_stored(self, table: str) -> DataFrame:
        df = self._read(table)
        columns = {name.lower() for name in df.columns}
        if table == "survey_questions" and "group_enable" not in columns:
            join_keys = ["version_id", "g_id"]
            require_columns(table, df, join_keys)
            flags_df = self._half(
                "question_groups", "version_id", "group_id", "enable"
            ).toDF(*join_keys, "switch")
            any_enabled = bool_or(col("switch").cast("boolean")).alias("group_enable")
            group_flags_df = (
                convert_types(table, flags_df).groupBy(*join_keys).agg(any_enabled)
            )
            df = convert_types(table, df).join(group_flags_df, join_keys, "left")
        if table == "exemptions" and "group_id" not in columns:
            questions_df = require_columns(table, df, ["id", "task_id", "xy_id"])
            groups_df = self._half("group_exemptions", "id", "task_id", "group_id")
            df = convert_types(table, questions_df).unionByName(
                convert_types(table, groups_df), allowMissingColumns=True
            )
        return convert_types(table, df)

    def _half(self, table: str, *columns: str) -> DataFrame:
        return require_columns(table, self._read(table), columns)

    def _read(self, table: str) -> DataFrame:
        name = self._names.get(table, self._prefix + table)
        with _translate_missing_table_error(table, name):
            # Spark caches file listings per session and would otherwise miss files added by other sessions.
            self.spark.catalog.refreshTable(name)
            return self.spark.table(name)


class DataFrameTables(Warehouse):
    """Tables backed by batch or streaming DataFrames. Tables that are not provided are read from ``fallback``."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        fallback: Warehouse | None = None,
    ) -> None:
        super().__init__(spark)
        self._tables = dict(tables)
        self._fallback = fallback

    def as_stored(self, table: str) -> DataFrame:
        return (
            self._tables[table]
            if table in self._tables
            else self._other_source(table).as_stored(table)
        )

    def around(self, period: Period, time_column: str = APPLIED) -> Warehouse:
        if (
            self._fallback is None
            or (pruned_fallback := self._fallback.around(period, time_column))
            is self._fallback
        ):
            return self
        pruned = copy.copy(self)
        pruned._fallback, pruned._opened = pruned_fallback, {}
        return pruned

    def shards(self, *tables: str) -> list[Warehouse]:
        if self._fallback is None or not self._tables.keys().isdisjoint(tables):
            return [self]
        return [
            DataFrameTables(self.spark, self._tables, shard)
            for shard in self._fallback.shards(*tables)
        ]

    def _open(self, table: str) -> DataFrame:
        return (
            super()._open(table)
            if table in self._tables
            else self._other_source(table)[table]
        )

    def _other_source(self, table: str) -> Warehouse:
        if self._fallback is None:
            raise SchemaError(f"the table {table} is missing")
        return self._fallback


Source = Warehouse | str | os.PathLike


def open_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    """Return ``source`` if it is a ``Warehouse``; otherwise open the path as a ``ParquetFolder``."""
    return source if isinstance(source, Warehouse) else ParquetFolder(spark, source)


def read_stream(
    spark: SparkSession,
    table: str,
    input_folder: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files arriving in ``input_folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_folder)
