"""Test parse loss reporting and reading published reports via catalog tables and pointer files, without a ``Store``."""

from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from fairtally.analysis.parse_losses import parse_loss_report
from fairtally.config import WEEKLY
from fairtally.jobs.losses import ParseLossCollector
from fairtally.jobs.publication import publish_period
from fairtally.plans.applications import get_rewarded_applications
from fairtally.plans.audits import application_audit, filing_audit, survey_audit
from fairtally.plans.details import valid_applications, valid_filings, valid_surveys
from fairtally.plans.tasks import build_task_history
from fairtally.sources.catalog import register_reports
from fairtally.sources.store import ConflictError, Store
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import VALID_TABLES, MONDAY, applicant, filing, surveyed, make_task
from tests.support import to_multiset, collect_task_metrics, values

WEEK_END, WEEK_BEFORE = "2019-12-22", "2019-12-15"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_current_pointer(store_path: Path, report: str, label: str = WEEK_END) -> str:
    return (store_path / "_current" / report / f"{label}.txt").read_text().strip()


def test_publish_scans_answers_once_for_audit_and_scoring(spark, folder_of, tmp_path):
    answers = [{"r_id": 1, "research_id": 1}] * 50_000
    source = folder_of(
        **VALID_TABLES
        | {
            "survey_answers": answers,
            "loan_tasks": [surveyed(1)],
            "filings": [filing(1)],
        }
    )
    n_read = collect_task_metrics(
        spark, lambda: publish_period(spark, source, WEEKLY, tmp_path, "read_once")
    )["read"]
    assert len(answers) <= n_read < 2 * len(answers)
    assert values(spark.table("read_once.valid_surveys"), "task_id") == [1]


def test_publish_does_not_rescan_old_filings_and_tasks_per_report(
    spark, folder_of, tmp_path
):
    n_old = 20_000
    old_ts = MONDAY - timedelta(days=30)
    filings = [filing(filing_id, c_date=str(old_ts)) for filing_id in range(2, n_old)]
    tasks = [make_task(task_id, old_ts, m_state=0) for task_id in range(2, n_old)]
    source = folder_of(
        **VALID_TABLES
        | {"filings": [filing(1), *filings], "loan_tasks": [surveyed(1), *tasks]}
    )
    n_read = collect_task_metrics(
        spark, lambda: publish_period(spark, source, WEEKLY, tmp_path, "read_little")
    )["read"]
    assert n_read < 8 * n_old
    assert values(spark.table("read_little.valid_surveys"), "task_id") == [1]


def test_published_reports_match_standalone_reports_with_null_keys_and_duplicate_ids(
    spark, folder_of, tmp_path
):
    """Filings outside the week invalidate in-week ones by phone, null phone and address. All rows are synthetic."""
    seconds_per_day = 86_400
    filings = [
        *(filing(filing_id, name="客户") for filing_id in (1, 2, 3, 4, 4)),
        filing(5, mobile_phone=None),
        filing(6, c_user=None, real_address=None),
        filing(11, -30 * seconds_per_day, extentive52=filing(1)["mobile_phone"]),
        filing(12, -31 * seconds_per_day, mobile_phone=None),
        *(
            filing(filing_id, filing_id * seconds_per_day, real_address="2号")
            for filing_id in range(20, 28)
        ),
    ]
    tasks = [
        surveyed(1),
        surveyed(1, MONDAY - timedelta(days=9)),
        surveyed(2, a_user_id=None),
        make_task(3, qrcode=7),
    ]
    tables = {
        "filings": filings,
        "loan_tasks": tasks,
        "managers": VALID_TABLES["managers"] * 2,
    }
    source = folder_of(**VALID_TABLES | tables)
    publish_period(spark, source, WEEKLY, tmp_path, "oddities")
    for report in (
        filing_audit,
        application_audit,
        survey_audit,
        valid_filings,
        valid_applications,
        valid_surveys,
    ):
        assert to_multiset(
            spark.table(f"oddities.{report.__name__}").drop("period_end")
        ) == to_multiset(report(spark, source))
    assert set(values(spark.table("oddities.filing_audit_valid"), "filing_id")) == {
        3,
        4,
    }


def test_task_history_includes_only_customers_affecting_the_week(spark, folder_of):
    """Task 3 blocks task 2 by phone, so task 2 no longer blocks task 1 by ID card. All contacts are synthetic."""
    contacts = {1: ("a", "A"), 2: ("b", "A"), 3: ("b", "B"), 4: ("c", "C")}
    applicants = [
        applicant(customer_id, mobile=mobile, id_card=card)
        for customer_id, (mobile, card) in contacts.items()
    ]
    tasks = [
        make_task(task_id, MONDAY - timedelta(days=10 * (task_id - 1)))
        for task_id in contacts
    ]
    warehouse = ParquetFolder(
        spark,
        folder_of(**VALID_TABLES | {"applicants": applicants, "loan_tasks": tasks}),
    )
    history_df = build_task_history(warehouse, WEEKLY, WEEKLY.period)
    assert values(history_df, "task_id") == [1, 2, 3]
    assert values(
        get_rewarded_applications(warehouse, WEEKLY, WEEKLY.period, tasks=history_df),
        "task_id",
    ) == [1]


def test_register_reports_rebuilds_catalog_and_rejects_conflicting_table(
    spark, tmp_path
):
    stores = [Store(spark, tmp_path / name) for name in ("the bank's reports", "other")]
    for store in stores:
        with store.transaction() as transaction:
            transaction.put("report", spark.range(2), WEEK_BEFORE)
            transaction.put("report", spark.range(0), WEEK_END)
    register_reports(stores[0], "rebuilt", ["report"])
    with pytest.raises(ConflictError, match="rebuilt.report exists"):
        register_reports(stores[1], "rebuilt", ["report"])
    assert to_multiset(spark.table("rebuilt.report")) == to_multiset(
        [(0, date(2019, 12, 15)), (1, date(2019, 12, 15))]
    )


@pytest.fixture
def garbled(spark, folder_of):
    """Return a warehouse containing synthetic malformed values."""
    filings = [
        filing(1, c_user="-1", extentive52=""),
        filing(2, c_date="2019-02-30 08:00:00", bank_id="", mobile_phone="%%%"),
        filing(3, c_date=None, c_user="None", mobile_phone="MTM5"),
    ]
    return ParquetFolder(
        spark,
        folder_of(
            filings=filings, applicants=[applicant(1, id_card="/w==", mobile=None)]
        ),
    )


def test_parse_loss_report_counts_null_unparseable_and_parsed_values(spark, garbled):
    assert {
        row[:2]: row[2:] for row in parse_loss_report(spark, garbled).collect()
    } == {
        ("filings", "c_date"): (3, 1, 1, 1),
        ("filings", "bank_id"): (3, 0, 1, 2),
        ("filings", "c_user"): (3, 0, 1, 2),
        ("filings", "mobile_phone"): (3, 0, 1, 2),
        ("filings", "extentive52"): (3, 2, 0, 1),
        ("applicants", "id_card"): (1, 0, 1, 0),
        ("applicants", "mobile"): (1, 1, 0, 0),
        ("roster", "bank_id"): (0, 0, 0, 0),
        ("roster", "manager_id"): (0, 0, 0, 0),
    }


# Each case is (transformation, whether the collector must rescan the table afterwards).
STEPS = {
    "a filter": (lambda df: df.filter("id = 1").select("name"), False),
    "a scan that runs twice": (lambda df: df.repartitionByRange(2, "id"), True),
    "a scan that is dropped": (
        lambda df: df.join(df.sparkSession.range(1).limit(0), "id"),
        True,
    ),
}


@pytest.mark.parametrize("step", STEPS)
def test_parse_loss_collector_rescans_only_if_observed_scan_is_repeated_or_pruned(
    spark, garbled, step
):
    (transform, expect_rescan), collector = STEPS[step], ParseLossCollector(garbled)
    transform(collector.watching("filings")["filings"]).collect()
    report_df = collector.report()
    assert bool(report_df.inputFiles()) == expect_rescan
    assert to_multiset(report_df) == to_multiset(
        parse_loss_report(spark, garbled).filter("table_name = 'filings'")
    )
