"""Test job outputs and how jobs handle reruns, interruptions and invalid input.

The roster CSV files, including their malformed ids, are synthetic.
"""

import csv
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, min_by, raise_error

from fairtally.config import WEEKLY, ConfigError, Period
from fairtally.definitions import get_sql_definition
from fairtally.jobs.audit import audit_run
from fairtally.jobs.backfill import leaderboard_backfill, publish_weeks
from fairtally.jobs.conformance import filing_conformance
from fairtally.jobs.cooldown_state import (
    LOADED_APPLICATIONS_TABLE,
    cooldown_state_incremental,
    list_loaded_months,
)
from fairtally.jobs.export import audit_csv_export, read_export
from fairtally.jobs.losses import list_reports
from fairtally.jobs.roster import ROSTER_HEADER, load_roster, write_roster_sheet
from fairtally.jobs.score_history import DAILY_SCORES, update_score_history
from fairtally.jobs.scoring import monthly_scoring_run, scoring_run, weekly_scoring_run
from fairtally.jobs.snapshot import open_snapshot, warehouse_snapshot
from fairtally.plans.applications import applications
from fairtally.sources.schemas import TABLES, SchemaError
from fairtally.sources.store import ConflictError, NotPublishedError, Store
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import VALID_TABLES, make_task
from tests.support import assert_equals_sql, to_multiset, values

WEEK_END = "2019-12-22"
HEADER = ",".join(ROSTER_HEADER.values())


@pytest.fixture
def warehouse(spark, messy):
    return ParquetFolder(spark, messy)


@pytest.fixture
def early(warehouse):
    """Return the warehouse with only the tasks and filings from before the reporting week."""
    tasks_df = warehouse["loan_tasks"]
    filings_df = warehouse["filings"]
    return warehouse.replacing(
        loan_tasks=tasks_df.filter("loan_apply_time < '2019-12-16'"),
        filings=filings_df.filter("c_date < '2019-12-16'"),
    )


def with_unreadable_table(warehouse, table: str):
    """Return a warehouse in which the given table has a valid schema but raises when its rows are read."""
    return warehouse.replacing(
        **{table: warehouse[table].filter(raise_error("stopped here").isNull())}
    )


def read_column_in_file_order(folder: str, column: str) -> list:
    return [
        value
        for path in sorted(Path(folder).glob("*.parquet"))
        for value in pq.read_table(path)[column].to_pylist()
    ]


def read_sheet_rows(folder: str) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).rglob("*.csv")):
        with path.open(encoding="utf-8-sig", newline="") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


@pytest.mark.parametrize(
    "job",
    [
        audit_run,
        weekly_scoring_run,
        leaderboard_backfill,
        warehouse_snapshot,
        filing_conformance,
        audit_csv_export,
    ],
)
def test_missing_column_fails_job_before_writing(spark, folder_of, tmp_path, job):
    folder = folder_of()
    pq.write_table(
        pq.read_table(f"{folder}/filings.parquet").drop_columns("c_date"),
        f"{folder}/filings.parquet",
    )
    with pytest.raises(SchemaError, match="filings.c_date is missing"):
        job(spark, folder, output=str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_weekly_scoring_publishes_seven_sorted_reports(
    spark, warehouse, messy, tmp_path
):
    empty_roster_totals_df = scoring_run(
        spark, warehouse, WEEKLY, tmp_path, roster=warehouse["roster"].limit(0)
    )
    assert "manager_ranking" not in values(empty_roster_totals_df, "report")
    weekly_scoring_run(spark, warehouse, output=tmp_path)
    store = Store(spark, tmp_path / "weekly")
    assert len(list_reports(store)) == 7
    for report in list_reports(store):
        assert_equals_sql(store.read(report), messy, get_sql_definition(report))
    for report, column in (
        ("daily_scores", "day"),
        ("manager_ranking", "bank_name"),
        ("bank_ranking", "bank_name"),
    ):
        written_values = [
            value
            for value in read_column_in_file_order(
                store.locate(report, WEEK_END), column
            )
            if value is not None
        ]
        assert written_values == sorted(written_values)


def test_monthly_scoring_publishes_eleven_reports(spark, messy, tmp_path):
    monthly_scoring_run(spark, messy, output=tmp_path)
    store = Store(spark, tmp_path / "monthly")
    assert len(list_reports(store)) == 11
    for report in list_reports(store):
        if report.startswith(("qr_", "daily_")):
            assert_equals_sql(store.read(report), messy, get_sql_definition(report))
    assert_equals_sql(
        store.read("manager_ranking"),
        messy,
        get_sql_definition("manager_ranking_monthly"),
    )


@pytest.mark.parametrize("job", [audit_run, weekly_scoring_run, audit_csv_export])
def test_rejects_different_period_with_same_end_date(spark, empty, tmp_path, job):
    job(spark, empty, output=tmp_path)
    published_paths = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        ConflictError, match="2019-12-16 to 2019-12-22 is published here"
    ):
        job(
            spark,
            empty,
            replace(WEEKLY, period=Period(date(2019, 12, 1), date(2019, 12, 22))),
            tmp_path,
        )
    assert sorted(tmp_path.rglob("*")) == published_paths


def test_export_partitions_by_bank_and_validity_without_duplicates(
    spark, warehouse, messy, tmp_path
):
    audit_csv_export(spark, warehouse, output=tmp_path)
    exported_df = audit_csv_export(spark, warehouse, output=tmp_path)
    assert sorted(int(row["filing_id"]) for row in read_sheet_rows(tmp_path)) == values(
        exported_df, "filing_id"
    )
    store = Store(spark, tmp_path / "exports")
    assert_equals_sql(
        read_export(store, WEEK_END), messy, get_sql_definition("filing_audit")
    )
    partition_keys = [
        {(row["bank_name"], row["is_valid"]) for row in read_sheet_rows(folder)}
        for folder in tmp_path.rglob("side=*")
    ]
    assert [len(keys) for keys in partition_keys] == [1] * exported_df.select(
        "bank_name", "is_valid"
    ).distinct().count()

    assert audit_csv_export(
        spark,
        warehouse.replacing(filings=warehouse["filings"].limit(0)),
        output=tmp_path,
    ).isEmpty()
    assert (
        read_sheet_rows(
            Path(store.pointer("filing_audit", WEEK_END)).read_text().strip()
        )
        == []
    )


def test_interrupted_snapshot_is_unreadable_until_completed_then_immutable(
    spark, warehouse, early, empty, tmp_path
):
    with pytest.raises(Exception, match="stopped here"):
        warehouse_snapshot(
            spark, with_unreadable_table(early, "roster"), output=tmp_path
        )
    with pytest.raises(NotPublishedError, match="lacks .*roster"):
        open_snapshot(Store(spark, tmp_path / "snapshots"), WEEK_END)

    completed_result = to_multiset(
        warehouse_snapshot(spark, warehouse, output=tmp_path)
    )
    warehouse_snapshot(
        spark,
        empty,
        replace(WEEKLY, period=Period.week_of(date(2019, 12, 29))),
        tmp_path,
    )
    assert (
        to_multiset(warehouse_snapshot(spark, empty, output=tmp_path))
        == completed_result
    )
    store = Store(spark, tmp_path / "snapshots")
    assert store.obsolete_folders() == []
    snapshot = open_snapshot(store, WEEK_END)
    for table in TABLES:
        assert to_multiset(snapshot[table]) == to_multiset(warehouse[table])


def test_roster_round_trips_through_csv_and_reload_overwrites(
    spark, warehouse, tmp_path
):
    write_roster_sheet(warehouse["roster"].repartition(3), str(tmp_path / "sheet"))
    load_roster(spark, str(tmp_path / "sheet"), tmp_path)
    roster_df = load_roster(spark, str(tmp_path / "sheet"), tmp_path)
    assert to_multiset(roster_df.drop("bank_key", "manager_key")) == to_multiset(
        warehouse["roster"]
    )


@pytest.mark.parametrize(
    ("encoding", "line_end"), [("utf-8-sig", "\r\n"), ("utf-8", "\n")]
)
def test_loads_roster_exported_from_spreadsheet(spark, tmp_path, encoding, line_end):
    lines = [HEADER, "007,甲村镇银行,1.80000E+15,甲,0042", ",,,,", ""]
    (tmp_path / "roster.csv").write_text(
        line_end.join(lines), encoding=encoding, newline=""
    )
    roster_df = load_roster(spark, str(tmp_path / "roster.csv"), tmp_path)
    assert to_multiset(roster_df) == to_multiset(
        [("007", "甲村镇银行", "1.80000E+15", "甲", "0042", 7, None), (None,) * 7]
    )


@pytest.mark.parametrize(
    "text",
    [
        "a,b,c,d,e\n",
        HEADER + ",备注\n",
        HEADER.rpartition(",")[0] + "\n",
        f"1,甲,2,乙,3\n{HEADER}\n",
        "",
    ],
)
def test_rejects_roster_with_invalid_header(spark, tmp_path, text):
    (tmp_path / "roster.csv").write_text(text, encoding="utf-8")
    with pytest.raises(SchemaError, match="header"):
        load_roster(spark, str(tmp_path / "roster.csv"), tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_quarantine_preserves_raw_values_and_rerun_adds_no_duplicates(
    spark, warehouse, tmp_path
):
    filing_conformance(spark, warehouse, tmp_path)
    assert values(
        filing_conformance(spark, warehouse, tmp_path), "filing_id"
    ) == values(warehouse["filings"], "id")
    raw_df = Store(spark, tmp_path / "filings").read("quarantine").select("raw.*")
    assert to_multiset(raw_df) == to_multiset(
        warehouse["filings"].join(raw_df, "id", "left_semi")
    )
    assert not raw_df.isEmpty()


def test_backfill_adds_only_missing_weeks_and_republishes_on_request(
    spark, warehouse, messy, tmp_path
):
    first_weeks = WEEKLY.contest.sundays()[:2]
    initial_store = Store(spark, tmp_path / "leaderboards")
    publish_weeks(initial_store, warehouse, WEEKLY, first_weeks)
    rankings_df = leaderboard_backfill(
        spark, warehouse, output=tmp_path, republish=first_weeks[1:]
    )
    assert_equals_sql(rankings_df, messy, get_sql_definition("leaderboard_backfill"))

    store = Store(spark, tmp_path / "leaderboards")
    path_unchanged = [
        store.locate("bank_ranking", str(week))
        == initial_store.locate("bank_ranking", str(week))
        for week in first_weeks
    ]
    assert path_unchanged == [True, False]
    assert_equals_sql(
        store.read("bank_ranking", WEEK_END).drop("period_end"),
        messy,
        get_sql_definition("bank_ranking"),
    )
    published_paths = sorted(tmp_path.rglob("*"))
    assert to_multiset(
        leaderboard_backfill(spark, warehouse, output=tmp_path)
    ) == to_multiset(rankings_df)
    assert sorted(tmp_path.rglob("*")) == published_paths
    with pytest.raises(ConfigError, match="Sunday"):
        publish_weeks(store, warehouse, WEEKLY, [date(2019, 12, 21)])


def test_backfill_after_new_data_matches_full_recompute(spark, early, messy, tmp_path):
    initial_rows = to_multiset(leaderboard_backfill(spark, early, output=tmp_path))
    updated_df = leaderboard_backfill(spark, messy, output=tmp_path)
    assert_equals_sql(updated_df, messy, get_sql_definition("leaderboard_backfill"))
    assert to_multiset(updated_df) != initial_rows


def test_score_merge_inserts_updates_deletes_and_is_idempotent(
    spark, warehouse, messy, tmp_path
):
    earlier_warehouse = warehouse.replacing(
        filings=warehouse["filings"].filter(col("c_date") < "2019-11-19")
    )
    assert set(
        values(
            update_score_history(spark, earlier_warehouse, output=tmp_path), "change"
        )
    ) == {"insert"}
    with pytest.raises(Exception, match="stopped here"):
        update_score_history(
            spark, with_unreadable_table(warehouse, "filings"), output=tmp_path
        )

    changes_df = update_score_history(spark, warehouse, output=tmp_path)
    assert set(values(changes_df, "change")) == {"insert", "update", "delete", "same"}
    assert set(
        values(update_score_history(spark, warehouse, output=tmp_path), "change")
    ) == {"same"}
    stored_df = DAILY_SCORES.read(Store(spark, tmp_path / "score_history"))
    assert_equals_sql(stored_df, messy, get_sql_definition("all_daily_scores"))


def filter_loan_tasks(warehouse, condition):
    return warehouse.replacing(loan_tasks=warehouse["loan_tasks"].filter(condition))


def test_cooldown_state_resumes_and_merges_late_rows_into_archived_months(
    spark, warehouse, messy, tmp_path
):
    def get_month_folders() -> dict[date, str]:
        store = Store(spark, tmp_path / "cooldown_state")
        return {
            month: store.locate(LOADED_APPLICATIONS_TABLE, str(month))
            for month in list_loaded_months(store)
        }

    late_task_id = (
        applications(warehouse, WEEKLY).agg(min_by("task_id", "applied_at")).first()[0]
    )
    on_time_input = filter_loan_tasks(
        warehouse, f"id <> {late_task_id} AND loan_apply_time < '2019-11-20'"
    )
    cooldown_state_incremental(
        spark, on_time_input, output=tmp_path, through=date(2019, 10, 15)
    )
    assert list(get_month_folders()) == [date(2019, 9, 1), date(2019, 10, 1)]
    cooldown_state_incremental(spark, on_time_input, output=tmp_path)
    folders_before = get_month_folders()

    remaining_input = filter_loan_tasks(
        warehouse, f"id = {late_task_id} OR loan_apply_time >= '2019-11-10'"
    )
    state_df = cooldown_state_incremental(spark, remaining_input, output=tmp_path)
    assert_equals_sql(state_df, messy, get_sql_definition("cooldown_state_incremental"))
    assert [
        month.month for month, _ in folders_before.items() & get_month_folders().items()
    ] == [10]

    published_paths = sorted(tmp_path.rglob("*"))
    for replay_filter in ("month(loan_apply_time) = 10", "id % 2 = 0", "false", "true"):
        assert to_multiset(
            cooldown_state_incremental(
                spark, filter_loan_tasks(warehouse, replay_filter), output=tmp_path
            )
        ) == to_multiset(state_df)
    assert sorted(tmp_path.rglob("*")) == published_paths


def test_cooldown_state_reflects_task_corrections_and_changed_cooldown_days(
    spark, folder_of, tmp_path
):
    def update_state(*tasks, config=WEEKLY) -> list[tuple]:
        state_df = cooldown_state_incremental(
            spark, folder_of(**VALID_TABLES, loan_tasks=tasks), config, tmp_path
        )
        return sorted(
            map(
                tuple,
                state_df.select("n_seen", "n_kept", "last_kept_task_id").collect(),
            )
        )

    september_task = make_task(1, datetime(2019, 9, 5))
    november_task = make_task(2, datetime(2019, 11, 5), customer_id=1)
    assert update_state(
        september_task, november_task, make_task(3, datetime(2019, 9, 9))
    ) == [(1, 1, 3), (2, 1, 1)]
    corrected_task = november_task | {"loan_apply_time": datetime(2019, 12, 14)}
    withdrawn_task = make_task(3, m_state=6)
    assert update_state(corrected_task, withdrawn_task) == [(2, 2, 2)]
    assert update_state(config=replace(WEEKLY, cooldown_days=101)) == [(2, 1, 1)]
