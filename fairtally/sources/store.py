"""Atomic publishing: readers see either the old results or the new ones, even if a job is interrupted.

Overwriting a folder in place deletes the published report before its replacement exists. Instead, Spark
writes each result to a new folder, and a small numbered commit file then records which folders are current::

    <root>/_commits/0000000002.json
    <root>/_current/manager_ranking/2019-12-22.txt
    <root>/manager_ranking/2019-12-22.v2.1f3a9c0e55d2/part-....parquet

A table consists of labelled parts, usually one per reporting period, and a transaction replaces only the
parts that it writes. Jobs for different periods can therefore run concurrently; if two write the same part,
the later commit fails. Folders from previous runs are never deleted: ``obsolete_folders`` lists them for the
deployment's retention policy. For users and scripts, each period of each table has a one-line pointer file at a
fixed path under ``_current`` that contains the path of the current folder.
"""

from __future__ import annotations

import copy
import json
import os
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from fairtally.config import Period
from fairtally.functions.checksums import checksum
from fairtally.sources.files import Folder
from fairtally.workspace import run_concurrently, new_scratch_folder

WHOLE_TABLE = "all"
_COMMITS = "_commits"
_FOLDER_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


class NotPublishedError(LookupError):
    """The requested data has not been published to the store."""


class ConflictError(RuntimeError):
    """A write conflicts with another writer's earlier change."""


@dataclass
class _Commit:
    """The content of a commit file. ``parts`` maps ``<table>/<label>`` to a folder, or to ``""`` if it has no rows."""

    number: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    schemas: dict[str, str] = field(default_factory=dict)
    progress: dict[str, Any] = field(default_factory=dict)


def _commit_file(number: int) -> str:
    return f"{_COMMITS}/{number:010d}.json"


def _pointer_file(table: str, label: str) -> str:
    return f"_current/{table}/{label}.txt"


def _compute_schema_and_checksum(df: DataFrame) -> tuple:
    return df.schema, df.agg(checksum(df.columns)).first()


def _rebase_changes(before: dict, after: dict, latest: dict) -> dict:
    """Return ``latest`` with the diff from ``before`` to ``after`` applied. Raise ``ConflictError`` on a conflict."""
    changes = {
        key: after.get(key)
        for key in before.keys() | after.keys()
        if before.get(key) != after.get(key)
    }
    if conflicts := [
        key
        for key, value in changes.items()
        if latest.get(key) not in (before.get(key), value)
    ]:
        raise ConflictError(
            f"another writer has changed {', '.join(sorted(conflicts))}"
        )
    return {
        key: value for key, value in (latest | changes).items() if value is not None
    }


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .limit(0)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
    )


class StoreView:
    """Read access to a consistent snapshot of a store."""

    def __init__(self, spark: SparkSession, folder: Folder, state: _Commit) -> None:
        self.spark = spark
        self._folder = folder
        self._state = state

    @property
    def root(self) -> str:
        return self._folder.root

    @property
    def progress(self) -> dict[str, Any]:
        """Job progress metadata, committed atomically with the tables."""
        return self._state.progress

    def tables(self) -> list[str]:
        return sorted(self._state.schemas)

    def labels(self, table: str) -> list[str]:
        """Return the labels of a table's parts, or an empty list if the table has not been written."""
        return sorted(
            part.partition("/")[2]
            for part in list(self._state.parts)
            if part.startswith(f"{table}/")
        )

    def locate(self, table: str, label: str = WHOLE_TABLE) -> str | None:
        """Return a part's folder path, or ``None`` for an empty part with no folder."""
        name = self._state.parts.get(f"{table}/{label}")
        if name is None:
            raise NotPublishedError(
                f"{self._folder.locate(table)} has not been published for {label}"
            )
        return self._folder.locate(name) if name else None

    def pointer(self, table: str, label: str) -> str:
        """Return the fixed path of the pointer file for a period's current folder."""
        return self._folder.locate(_pointer_file(table, label))

    def schema(self, table: str) -> StructType:
        if table not in self._state.schemas:
            raise NotPublishedError(
                f"nothing has been published as {self._folder.locate(table)}"
            )
        return StructType.fromJson(json.loads(self._state.schemas[table]))

    def read(self, table: str, *labels: str) -> DataFrame:
        """Read the parts of a table with the given labels (all by default)."""
        folders = [
            folder
            for label in labels or self.labels(table)
            if (folder := self.locate(table, label))
        ]
        if not folders:
            return empty_dataframe(self.spark, self.schema(table))
        return (
            self.spark.read.schema(self.schema(table))
            .option("recursiveFileLookup", True)
            .parquet(*folders)
        )

    def read_partitioned(self, table: str, *labels: str) -> DataFrame:
        """Read parts written by ``put_partitioned``, with support for partition pruning."""
        folders = [self.locate(table, label) for label in labels or self.labels(table)]
        schema = self.schema(table)
        reader = self.spark.read.schema(schema).option(
            "basePath", self._folder.locate(table)
        )
        return reader.parquet(*folders).select(schema.names)


class Transaction(StoreView):
    """An atomic set of changes. It reads its own writes, and threads may write different tables concurrently."""

    def __init__(self, spark: SparkSession, folder: Folder, state: _Commit) -> None:
        super().__init__(spark, folder, state)
        self.made: list[str] = []
        # Labels of the periods whose pointer files are updated after the commit.
        self.periods: set[str] = set()

    def new_part(self, table: str, schema: StructType, label: str = WHOLE_TABLE) -> str:
        """Reserve an unused folder for the part ``label``, which the caller can write to in any format."""
        self._state.parts[f"{table}/{label}"] = self._reserve(table, label, schema)
        return self.locate(table, label)

    def label_for(self, period: Period) -> str:
        """Register a period and return its end date as the label. Fail if it was published with another start date."""
        start = self.progress.setdefault(f"start of {period.end}", str(period.start))
        if start != str(period.start):
            raise ConflictError(
                f"{start} to {period.end} is published here; give {period.start} another output"
            )
        self.periods.add(str(period.end))
        return str(period.end)

    def put(self, table: str, df: DataFrame, label: str = WHOLE_TABLE) -> DataFrame:
        """Write ``df`` as the part ``label`` and read it back. Keep the existing part if the data is unchanged."""
        part = f"{table}/{label}"
        previous_name = self._state.parts.get(part)
        previous_df = self.read(table, label) if previous_name else None
        df.write.parquet(self.new_part(table, df.schema, label))
        if previous_name and _compute_schema_and_checksum(
            previous_df
        ) == _compute_schema_and_checksum(self.read(table, label)):
            self._folder.remove(self._state.parts[part])
            self._state.parts[part] = previous_name
        return self.read(table, label)

    def put_all(
        self, tables: Mapping[str, DataFrame], label: str = WHOLE_TABLE
    ) -> None:
        """Write several tables concurrently using ``put``."""
        run_concurrently(
            self.spark,
            [partial(self.put, table, df, label) for table, df in tables.items()],
        )

    def put_by_date(
        self, table: str, df: DataFrame, date_column: str, labels: Sequence[str]
    ) -> None:
        """Write one part per date in a single pass. ``labels`` must list all dates, including those without rows."""
        name = self._reserve(table, f"by_{date_column}", df.schema)
        df.withColumn("label", col(date_column)).write.partitionBy("label").parquet(
            self._folder.locate(name)
        )
        partitions = self._folder.children(name)
        for label in labels:
            self._state.parts[f"{table}/{label}"] = (
                f"{name}/label={label}" if f"label={label}" in partitions else ""
            )

    def put_partitioned(
        self, table: str, df: DataFrame, partition_columns: Sequence[str], label: str
    ) -> None:
        """Write ``df`` as a single part, partitioned by ``partition_columns``."""
        # Partition discovery across several folders works only if those folders also have key=value names.
        name = self._state.parts[f"{table}/{label}"] = self._reserve(
            table, label, df.schema, prefix="part="
        )
        df.write.partitionBy(*partition_columns).parquet(self._folder.locate(name))

    def withdraw(self, table: str, labels: Sequence[str]) -> None:
        """Remove parts from a table without deleting their files."""
        for label in labels:
            del self._state.parts[f"{table}/{label}"]

    def _reserve(
        self, table: str, label: str, schema: StructType, prefix: str = ""
    ) -> str:
        if not (_FOLDER_NAME.fullmatch(table) and _FOLDER_NAME.fullmatch(label)):
            raise ValueError(
                f"the table {table!r} and the label {label!r} have to be plain folder names"
            )
        self._state.schemas[table] = schema.toNullable().json()
        name = (
            f"{table}/{prefix}{label}.v{self._state.number + 1}.{uuid.uuid4().hex[:12]}"
        )
        self.made.append(name)
        return name


class Store(StoreView):
    """A snapshot of the tables published under ``root``, as of when this instance was opened or last committed."""

    def __init__(self, spark: SparkSession, root: str | os.PathLike) -> None:
        super().__init__(spark, Folder(spark, os.fspath(root)), _Commit())
        if commits := [
            name for name in self._folder.children(_COMMITS) if name.endswith(".json")
        ]:
            self._state = self._load(f"{_COMMITS}/{commits[-1]}")

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all writes in the block, or roll them back if it raises."""
        before = self._state
        after = copy.deepcopy(before)
        transaction = Transaction(self.spark, self._folder, after)
        try:
            yield transaction
        except Exception:
            for name in transaction.made:
                self._folder.remove(name)
            raise
        if after != before:
            self._commit(before, after)
        for table in self.tables():
            for label in transaction.periods.intersection(self.labels(table)):
                self._folder.update_text(
                    _pointer_file(table, label), f"{self.locate(table, label)}\n"
                )

    def obsolete_folders(self) -> list[str]:
        """List superseded or uncommitted folders. They are safe to delete once no job is reading or writing them."""
        all_folders = {
            f"{table}/{name}"
            for table in self.tables()
            for name in self._folder.children(table)
        }
        in_use = {"/".join(name.split("/")[:2]) for name in self._state.parts.values()}
        return [self._folder.locate(name) for name in sorted(all_folders - in_use)]

    def _commit(self, before: _Commit, after: _Commit) -> None:
        """Commit with optimistic concurrency: if another writer took the next commit number, rebase and retry."""
        latest = self._state
        while True:
            state = _Commit(
                latest.number + 1,
                _rebase_changes(before.parts, after.parts, latest.parts),
                _rebase_changes(before.schemas, after.schemas, latest.schemas),
                _rebase_changes(before.progress, after.progress, latest.progress),
            )
            name = _commit_file(state.number)
            try:
                self._folder.create_text(
                    name, json.dumps(asdict(state), indent=1, sort_keys=True)
                )
            except FileExistsError:
                latest = self._load(name)
            else:
                self._state = state
                return

    def _load(self, name: str) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(name)))


def open_store(
    spark: SparkSession, output: str | os.PathLike | None, name: str
) -> Store:
    """Open the store ``name`` under ``output``, or in a new folder on shared storage if ``output`` is ``None``."""
    return Store(
        spark,
        (
            new_scratch_folder(spark, name)
            if output is None
            else f"{os.fspath(output).rstrip('/')}/{name}"
        ),
    )
