"""Helpers for building small test inputs and comparing results."""

import base64
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from fairtally.session import build_session
from fairtally.sources.schemas import SCHEMAS

ALL_SCHEMAS = SCHEMAS | {
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderdate timestamp_ntz",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_DUCKDB_TYPES = {"int": "INTEGER", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}


def start_spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # This zone has a DST transition during the campaign, which exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("fairtally-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def spark_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def collect_task_metrics(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return the number of rows its stages ``read`` from files and ``shuffled``."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().nextJobId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(
        tracker.getJobInfo, range(first_job_id, jvm_context.dagScheduler().nextJobId())
    )
    # Spark quickly evicts skipped stages from the status store.
    retained_stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    stages = list(map(jvm_context.statusStore().lastStageAttempt, retained_stage_ids))
    return Counter(
        read=sum(stage.inputRecords() for stage in stages),
        shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
    )


def encode_base64(text: str) -> str:
    return base64.b64encode(text.encode()).decode()


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, ddl.split(","))]
    )


def create_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    schema = ddl_to_arrow_schema(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    return spark.createDataFrame(table, ddl)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows keyed by column name to a single Parquet file. Missing columns are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), ddl_to_arrow_schema(ALL_SCHEMAS[table_name])),
        path,
    )


def write_tables(warehouse_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    for table_name in ALL_SCHEMAS:
        write_table(
            warehouse_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, []),
        )
    return str(warehouse_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return rows as a multiset, rounding floats to 11 significant digits so summation order does not matter."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return value

    return Counter(
        tuple(map(normalize, row))
        for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def values(df: DataFrame, column: str) -> list:
    return sorted(row[column] for row in df.collect())


def index_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each value of the unique column ``key`` to one column's value, or to a tuple for multiple columns."""
    rows = df.collect()
    result = {
        row[key]: (
            row[columns[0]]
            if len(columns) == 1
            else tuple(row[name] for name in columns)
        )
        for row in rows
    }
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def run_sql(
    warehouse_dir: str, query: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run ``query`` in DuckDB against a warehouse directory and return the result's schema and rows."""
    with duckdb.connect() as connection:
        for table_name in ALL_SCHEMAS:
            connection.read_parquet(
                f"{warehouse_dir}/{table_name}.parquet"
            ).create_view(table_name)
        result = connection.sql(query)
        return (
            list(zip(result.columns, map(str, result.types), strict=True)),
            result.fetchall(),
        )


def assert_equals_sql(result_df: DataFrame, warehouse_dir: str, query: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected_schema, expected_rows = run_sql(warehouse_dir, query)
    assert [
        (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
        for name, dtype in result_df.dtypes
    ] == expected_schema
    actual = to_multiset(result_df)
    expected = to_multiset(expected_rows)
    assert (
        actual == expected
    ), f"surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"
    return len(expected_rows)
