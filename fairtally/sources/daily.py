"""Tasks and filings partitioned by day, so a period can be read without scanning the full history.

A survey may finish long after its application, so each day's tasks are subpartitioned by finish week::

    loan_tasks/part=<delivery>/day=2019-12-13/finish_week=2019-12-16/part-....parquet
"""

from collections.abc import Mapping
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from fairtally.config import Period
from fairtally.functions.times import during, parse_time
from fairtally.sources.schemas import SCHEMAS
from fairtally.sources.store import NotPublishedError, StoreView, empty_dataframe
from fairtally.sources.warehouse import APPLIED, FINISHED, DataFrameTables, Warehouse

DATED_TABLES = ("loan_tasks", "filings")


def partition_dates(table: str) -> dict[str, Column]:
    """Derive ``day`` (application or creation date) and, for tasks, ``finish_week``; null if missing or unparseable."""
    if table == "filings":
        return {"day": parse_time(col("c_date")).cast("date")}
    return {
        "day": col(APPLIED).cast("date"),
        "finish_week": trunc(col(FINISHED).cast("date"), "week"),
    }


def read_daily_partitions(store: StoreView, table: str, *deliveries: str) -> DataFrame:
    """Read the given deliveries of a table (all by default), including the ``partition_dates`` columns."""
    if not store.labels(table):
        return empty_dataframe(
            store.spark, StructType.fromDDL(SCHEMAS[table])
        ).withColumns(partition_dates(table))
    return store.read_partitioned(table, *deliveries)


class DailyTables(DataFrameTables):
    """``DATED_TABLES`` with a ``day`` column, and a fallback warehouse for all other tables."""

    def __init__(self, tables: Mapping[str, DataFrame], fallback: Warehouse) -> None:
        super().__init__(fallback.spark, tables, fallback)

    @classmethod
    def open(cls, store: StoreView, fallback: Warehouse) -> Self:
        """Open the tasks and filings loaded into ``store`` as a source for any job."""
        if "deliveries" not in store.progress:
            raise NotPublishedError(f"no delivery has been loaded into {store.root}")
        return cls(
            {table: read_daily_partitions(store, table) for table in DATED_TABLES},
            fallback,
        )

    def around(self, period: Period, time_column: str = APPLIED) -> Warehouse:
        filters = dict.fromkeys(DATED_TABLES, during(col("day"), period))
        if time_column == FINISHED:
            filters["loan_tasks"] = during(
                col("finish_week"),
                Period(Period.week_of(period.start).start, period.end),
            )
        return DailyTables(
            {table: df.filter(filters[table]) for table, df in self._tables.items()},
            self._fallback,
        )
