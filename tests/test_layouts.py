"""Test that date-partitioned and bucketed inputs give the same results while pruning files or avoiding large shuffles."""

import re
from collections.abc import Iterator
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    mode,
    pmod,
    raise_error,
    when,
    xxhash64,
)

from fairtally.config import WEEKLY, ConfigError, Period
from fairtally.definitions import get_sql_definition
from fairtally.jobs.audit import audit_run
from fairtally.jobs.ingest import compact_days, day_totals, load_delivery
from fairtally.jobs.losses import PARSE_LOSSES
from fairtally.jobs.scoring import bucketed_scoring_run, weekly_scoring_run
from fairtally.plans.audits import application_audit, filing_audit, survey_audit
from fairtally.plans.completion import survey_completion
from fairtally.plans.details import valid_applications, valid_filings, valid_surveys
from fairtally.plans.tasks import get_admitted_customer_tasks
from fairtally.sources.bucketed import (
    BUCKET_KEYS,
    BucketedTables,
    add_to_buckets,
    bucket_tables,
    compact_buckets,
)
from fairtally.sources.daily import DATED_TABLES, DailyTables
from fairtally.sources.schemas import SchemaError
from fairtally.sources.store import ConflictError, NotPublishedError, Store
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import filing, make_task
from tests.support import (
    assert_equals_sql,
    to_multiset,
    create_dataframe,
    spark_settings,
    collect_task_metrics,
    values,
)

N_BUCKETS = 16


def iter_plan_nodes(plan) -> Iterator:
    yield plan
    children = plan.children()
    for index in range(children.size()):
        yield from iter_plan_nodes(children.apply(index))


def find_plan_nodes(df: DataFrame, name_prefix: str) -> list:
    nodes = iter_plan_nodes(df._jdf.queryExecution().executedPlan().initialPlan())
    return [node for node in nodes if node.nodeName().startswith(name_prefix)]


def iter_scanned_files(scan) -> Iterator:
    return (
        file for partition in scan.inputRDD().partitions() for file in partition.files()
    )


@pytest.fixture(scope="module")
def warehouse(spark, messy):
    return ParquetFolder(spark, messy)


@pytest.fixture(scope="module")
def daily(spark, warehouse, tmp_path_factory):
    """Load date-partitioned tables from overlapping, out-of-order deliveries."""
    output = tmp_path_factory.mktemp("daily")
    for condition in ("id % 3 > 0", "id % 3 < 2"):
        store = load_delivery(
            spark,
            {table: warehouse[table].filter(condition) for table in DATED_TABLES},
            output,
        )
    return store, DailyTables.open(store, warehouse)


def test_delivered_rows_are_stored_once_and_unchanged_in_day_partitions(
    warehouse, messy, daily
):
    store, tables = daily
    assert_equals_sql(day_totals(store), messy, get_sql_definition("day_totals"))
    assert all(
        to_multiset(tables[table]) == to_multiset(warehouse[table])
        for table in DATED_TABLES
    )


@pytest.mark.parametrize("run", [audit_run, weekly_scoring_run])
def test_jobs_accept_daily_tables(spark, messy, daily, run):
    assert_equals_sql(run(spark, daily[1]), messy, get_sql_definition(run.__name__))


@pytest.mark.parametrize(
    "report", [filing_audit, valid_filings, application_audit, valid_applications]
)
def test_detail_scan_prunes_partitions_to_reporting_week(spark, daily, report):
    scans = find_plan_nodes(
        report(spark, daily[1].replacing(roster=daily[1]["roster"])), "Scan parquet"
    )
    partitioned_scans = (
        scan for scan in scans if scan.relation().partitionSchema().nonEmpty()
    )
    (scan,) = (
        scan
        for scan in partitioned_scans
        if re.search("name|bank_pro_id", scan.requiredSchema().simpleString())
    )
    days = {
        re.search(r"day=([\d-]+)", file.urlEncodedPath())[1]
        for file in iter_scanned_files(scan)
    }
    assert scan.partitionFilters().nonEmpty()
    assert days and all("2019-12-16" <= day <= "2019-12-22" for day in days)


@pytest.mark.parametrize(
    ("report", "period", "weeks"),
    [
        (survey_audit, WEEKLY.period, {"2019-12-16"}),
        (
            valid_surveys,
            Period(date(2019, 12, 14), date(2019, 12, 17)),
            {"2019-12-09", "2019-12-16"},
        ),
    ],
)
def test_survey_detail_scan_prunes_partitions_by_finish_week(
    spark, messy, daily, report, period, weeks
):
    config = replace(WEEKLY, period=period)
    scans = find_plan_nodes(
        report_df := report(spark, daily[1], config), "Scan parquet"
    )
    (scan,) = (
        scan for scan in scans if "bank_pro_id" in scan.requiredSchema().simpleString()
    )
    assert {
        re.search(r"finish_week=([^/]+)", file.urlEncodedPath())[1]
        for file in iter_scanned_files(scan)
    } == weeks
    assert to_multiset(report_df) == to_multiset(report(spark, messy, config))


def test_late_rows_append_to_day_partitions_and_failed_or_repeated_loads_are_noops(
    spark, folder_of, tmp_path
):
    def make_delivery(**rows_by_table) -> dict[str, DataFrame]:
        source = ParquetFolder(spark, folder_of(**rows_by_table))
        return {table: source[table] for table in rows_by_table}

    def get_file_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    # 02:30 on this date falls in the DST gap of the session time zone.
    first = make_delivery(
        loan_tasks=[make_task(1), make_task(2, datetime(2020, 3, 8, 2, 30))],
        filings=[filing(1, c_date="None")],
    )
    second = make_delivery(
        loan_tasks=[
            make_task(3, datetime(2019, 12, 16, 23, 59, 59)),
            make_task(4, None),
        ],
        filings=[filing(2)],
    )
    with pytest.raises(NotPublishedError):
        DailyTables.open(
            Store(spark, tmp_path / "daily"), ParquetFolder(spark, tmp_path)
        )
    load_delivery(spark, first, tmp_path)
    mtimes_before = get_file_mtimes()

    with pytest.raises(SchemaError, match="filings.latitude is missing"):
        load_delivery(
            spark, second | {"filings": second["filings"].drop("latitude")}, tmp_path
        )
    with pytest.raises(Exception, match="stopped here"):
        failing_df = second["filings"].withColumn(
            "name", raise_error("stopped here").cast("string")
        )
        load_delivery(spark, second | {"filings": failing_df}, tmp_path)
    load_delivery(spark, first, tmp_path)
    assert get_file_mtimes() == mtimes_before

    # The three new rows are read twice: once for their ids and once for the write. No stored rows are read.
    assert (
        collect_task_metrics(spark, lambda: load_delivery(spark, second, tmp_path))[
            "read"
        ]
        == 6
    )
    assert mtimes_before.items() < get_file_mtimes().items()
    monday = date(2019, 12, 16)
    dst_start = date(2020, 3, 8)
    assert to_multiset(day_totals(Store(spark, tmp_path / "daily"))) == to_multiset(
        [
            ("loan_tasks", monday, 2, 1, 3),
            ("loan_tasks", dst_start, 1, 2, 2),
            ("loan_tasks", None, 1, 4, 4),
        ]
        + [("filings", None, 1, 1, 1), ("filings", monday, 1, 2, 2)]
    )


def test_compact_days_merges_late_rows_once_and_preserves_id_deduplication(
    spark, folder_of, tmp_path
):
    timestamps = [datetime(2019, 12, 16), datetime(2019, 12, 17), None]
    source = ParquetFolder(
        spark,
        folder_of(
            loan_tasks=[make_task(n, timestamps[n % 3]) for n in range(12)],
            filings=[filing(1)],
        ),
    )

    def load_id_range(min_id: int, max_id: int) -> None:
        in_range = col("id").between(min_id, max_id)
        load_delivery(
            spark,
            {table: source[table].filter(in_range) for table in DATED_TABLES},
            tmp_path,
        )

    with pytest.raises(NotPublishedError):
        compact_days(spark, tmp_path)
    load_id_range(0, 2)
    load_id_range(3, 5)
    first_compacted_path = compact_days(spark, tmp_path).locate(
        "loan_tasks", "000001-000002"
    )
    files = list(Path(first_compacted_path).rglob("*.parquet"))
    assert len(files) == len({path.parent for path in files}) == len(timestamps)

    load_id_range(2, 8)
    load_id_range(9, 11)
    store = compact_days(spark, tmp_path)
    assert store.labels("loan_tasks") == [
        "000001-000002",
        "000003-000004",
    ] and store.labels("filings") == ["000001"]
    assert store.locate("loan_tasks", "000001-000002") == first_compacted_path
    tables = DailyTables.open(store, source)
    assert all(
        to_multiset(tables[table]) == to_multiset(source[table])
        for table in DATED_TABLES
    )
    assert values(
        tables.around(Period(date(2019, 12, 17), date(2019, 12, 17)))["loan_tasks"],
        "id",
    ) == [1, 4, 7, 10]


@pytest.fixture(scope="module")
def bucketed(spark, sample, tmp_path_factory):
    """Open bucketed tables after dropping their catalog entries to simulate a new session."""
    source = ParquetFolder(spark, sample)
    store = bucket_tables(spark, source, tmp_path_factory.mktemp("bucketed"), N_BUCKETS)
    for table in spark.catalog.listTables(pattern="bucketed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    return store, BucketedTables(
        store, source.replacing(banks=broadcast(source["banks"]))
    )


def test_bucketing_preserves_all_rows_and_isolates_hot_keys(spark, sample, bucketed):
    store, tables = bucketed
    for table, key in BUCKET_KEYS.items():
        source_df = ParquetFolder(spark, sample)[table]
        assert (
            tables[table]
            .exceptAll(source_df)
            .union(source_df.exceptAll(tables[table]))
            .isEmpty()
        )
        bucket_sizes = values(
            store.read(table).groupBy(pmod(F.hash(key), lit(N_BUCKETS))).count(),
            "count",
        )
        assert max(bucket_sizes) < 1.5 * sum(bucket_sizes) / N_BUCKETS
    assert (
        store.read("survey_answers_crowd").count()
        > tables["survey_answers"].count() / 12
    )


@pytest.fixture(scope="module")
def grown(spark, sample, tmp_path_factory):
    """Bucket the sample in two deliveries. The first has few rows for the survey and applicant keys that become hot."""
    source = ParquetFolder(spark, sample)
    output = tmp_path_factory.mktemp("grown")
    first_delivery = {}
    second_delivery = {}
    for table, key in BUCKET_KEYS.items():
        df = source[table]
        (most_frequent_key,) = df.agg(mode(key)).first()
        in_first_delivery = (
            pmod(
                xxhash64(*df.columns),
                when(col(key) == most_frequent_key, 29).otherwise(2),
            )
            == 0
        )
        first_delivery[table], second_delivery[table] = df.filter(
            in_first_delivery
        ), df.filter(~in_first_delivery)
    bucket_tables(spark, source.replacing(**first_delivery), output, N_BUCKETS)
    store = add_to_buckets(spark, second_delivery, output, "week-2")
    return store, BucketedTables(
        store, source.replacing(banks=broadcast(source["banks"]))
    )


def test_key_that_becomes_hot_is_excluded_from_buckets(grown):
    store, tables = grown
    bucketed_df, hot_key_df = (
        shard["survey_answers"] for shard in tables.shards("survey_answers")
    )
    assert (
        store.read("survey_answers_crowd", "all").dropna(subset="research_id").isEmpty()
    )
    assert (
        hot_key_df.count() > bucketed_df.count() / 12
        and hot_key_df.join(bucketed_df, "research_id", "left_semi").isEmpty()
    )


def test_delivery_reads_no_stored_rows_and_overwrites_only_its_previous_version(
    spark, warehouse, tmp_path
):
    def read_answers() -> DataFrame:
        return BucketedTables(Store(spark, tmp_path / "bucketed"), warehouse)[
            "survey_answers"
        ]

    def add_answers(df: DataFrame, delivery_name: str = "late") -> None:
        add_to_buckets(spark, {"survey_answers": df}, tmp_path, delivery_name)

    new_df = create_dataframe(
        spark, "r_id bigint, research_id bigint", [(n, n % 7) for n in range(40)]
    )
    with pytest.raises(NotPublishedError, match="no buckets"):
        add_answers(new_df)
    bucket_tables(spark, warehouse, tmp_path, 2)
    assert (
        collect_task_metrics(spark, lambda: add_answers(new_df.filter("r_id < 30")))[
            "read"
        ]
        == 0
    )
    add_answers(new_df.filter("r_id >= 10"))
    with pytest.raises(SchemaError, match="r_id is missing"):
        add_answers(new_df.drop("r_id"))
    with pytest.raises(ConfigError, match="bucketed first"):
        add_answers(new_df, "all")
    assert to_multiset(read_answers()) == to_multiset(
        warehouse["survey_answers"].union(new_df.filter("r_id >= 10"))
    )

    bucket_tables(spark, warehouse, tmp_path, 3)
    assert to_multiset(read_answers()) == to_multiset(warehouse["survey_answers"])


@pytest.mark.parametrize("table", ["loan_tasks", "applicants"])
def test_rejects_overlapping_delivery_without_writing(
    spark, warehouse, tmp_path, table
):
    df = warehouse[table]
    bucket_tables(
        spark, warehouse.replacing(**{table: df.filter("id % 3 = 0")}), tmp_path, 2
    )
    add_to_buckets(spark, {table: df.filter("id % 3 = 1")}, tmp_path, "monday")
    with pytest.raises(
        ConflictError,
        match=f"{df.filter('id % 3 = 1').count()} of the {table} in tuesday",
    ):
        overlapping_delivery = {
            table: df.filter("id % 3 > 0"),
            "photo_answers": warehouse["photo_answers"],
        }
        add_to_buckets(spark, overlapping_delivery, tmp_path, "tuesday")
    assert not list(tmp_path.rglob("tuesday*"))
    store = add_to_buckets(spark, {table: df.filter("id % 3 > 0")}, tmp_path, "monday")
    assert to_multiset(BucketedTables(store, warehouse)[table]) == to_multiset(df)


@pytest.fixture(scope="module")
def compacted(spark, sample, tmp_path_factory):
    """Bucket the sample in three deliveries, then compact the last two."""
    source = ParquetFolder(spark, sample)
    output = tmp_path_factory.mktemp("compacted")
    first_delivery, *later_deliveries = (
        {
            table: source[table].filter(pmod(xxhash64("*"), lit(3)) == delivery_index)
            for table in BUCKET_KEYS
        }
        for delivery_index in range(3)
    )
    bucket_tables(spark, source.replacing(**first_delivery), output, N_BUCKETS)
    for delivery_name, delivery in zip(["monday", "tuesday"], later_deliveries):
        add_to_buckets(spark, delivery, output, delivery_name)
    store = compact_buckets(spark, output)
    return store, BucketedTables(
        store, source.replacing(banks=broadcast(source["banks"]))
    )


def test_compacted_deliveries_have_one_file_per_bucket_and_cannot_be_reloaded(
    spark, sample, compacted
):
    (store, tables), source = compacted, ParquetFolder(spark, sample)
    for table in BUCKET_KEYS:
        assert store.labels(table) == ["all", "merged-000002"]
        assert len(store.read(table, "merged-000002").inputFiles()) == N_BUCKETS
        assert (
            tables[table]
            .exceptAll(source[table])
            .union(source[table].exceptAll(tables[table]))
            .isEmpty()
        )
    output = Path(store.root).parent
    with pytest.raises(ConflictError, match="monday has been compacted"):
        add_to_buckets(
            spark, {"photo_answers": source["photo_answers"]}, output, "monday"
        )
    assert compact_buckets(spark, output).obsolete_folders() == store.obsolete_folders()


@pytest.mark.parametrize("layout", ["bucketed", "grown", "compacted"])
@pytest.mark.parametrize(
    ("plan", "kind", "keys"),
    [
        (
            lambda tables: get_admitted_customer_tasks(tables, WEEKLY),
            "SortMergeJoin",
            r"\[applicant_id",
        ),
        (
            lambda tables: survey_completion(tables.spark, tables),
            "HashAggregate",
            r"=\[bit_or\(answered[^,]*\]",
        ),
    ],
    ids=["tasks with applicants", "answers per survey"],
)
def test_bucketed_joins_and_aggregations_avoid_shuffle(
    request, spark, sample, layout, plan, kind, keys
):
    _, tables = request.getfixturevalue(layout)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = plan(tables)
        subplans = [
            node.toString()
            for node in find_plan_nodes(result_df, kind)
            if re.search(keys, node.simpleString(99))
        ]
    (bucketed_plan,) = (
        subplan
        for subplan in subplans
        if f"SelectedBucketsCount: {N_BUCKETS} out of" in subplan
    )
    assert (
        bucketed_plan.count("Bucketed: true") == 2
        and "Exchange hashpartitioning" not in bucketed_plan
    )
    assert to_multiset(result_df) == to_multiset(plan(ParquetFolder(spark, sample)))


@pytest.mark.parametrize("tables", ["messy", "empty"])
def test_bucketed_scoring_matches_sql_definitions(request, spark, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    totals_df = bucketed_scoring_run(spark, folder, output=tmp_path)
    assert_equals_sql(totals_df, folder, get_sql_definition("weekly_scoring_run"))
    store = Store(spark, tmp_path / "weekly")
    for table in store.tables():
        definition = get_sql_definition(
            "parse_loss_report" if table == PARSE_LOSSES else table
        )
        assert_equals_sql(store.read(table), folder, definition)
