"""Test that customers with a single task bypass the cooldown shuffles without changing the results."""

from dataclasses import replace
from datetime import timedelta

import pytest

from fairtally.analysis.reconciliation import (
    _find_mismatches,
    audit_scoring_disagreement,
)
from fairtally.config import WEEKLY
from fairtally.jobs.score_history import all_daily_scores
from fairtally.operators.bursts import drop_bursts
from fairtally.operators.cooldown import IS_SINGLETON, mark_singletons
from fairtally.operators.joins import stacked
from fairtally.plans.applications import application_cooldown_flags
from fairtally.plans.filings import filing_rule_flags
from fairtally.plans.scores import RewardedRecords, compute_daily_scores
from fairtally.plans.surveys import survey_rule_flags
from fairtally.sources.warehouse import ParquetFolder
from tests.campaign import VALID_TABLES, MONDAY, applicant, filing, surveyed
from tests.support import (
    to_multiset,
    create_dataframe,
    spark_settings,
    collect_task_metrics,
    values,
)

N_NEWCOMERS = 3_000


@pytest.fixture
def newcomers(folder_of) -> str:
    ids = range(1, N_NEWCOMERS + 1)
    customer_tables = {
        "applicants": list(map(applicant, ids)),
        "loan_tasks": list(map(surveyed, ids)),
    }
    return folder_of(**VALID_TABLES | customer_tables | {"filings": [filing(1)]})


@pytest.fixture
def oddities(folder_of) -> str:
    """Write synthetic rows with shared and null contact details, and duplicate task, applicant, QR code and filing IDs."""
    contacts = [
        ("a", "A"),
        ("b", "A"),
        ("b", "B"),
        (None, "C"),
        ("d", None),
        ("e", "E"),
        ("f", "F"),
        ("f", "G"),
    ]
    applicants = [
        applicant(number, mobile=mobile, id_card=id_card)
        for number, (mobile, id_card) in enumerate(contacts, 1)
    ]
    applicants += map(applicant, (9, 9, 10, 11, 12, 13))
    tasks = [
        surveyed(1, qrcode=1),
        *(surveyed(number, MONDAY - timedelta(days=number)) for number in range(2, 8)),
        surveyed(6, MONDAY - timedelta(days=6), customer_id=8),
        surveyed(9),
        *[surveyed(10)] * 2,
        surveyed(11, qrcode=1),
        surveyed(12, user_id=None, research_apply_id=None),
        surveyed(13, research_over_time=MONDAY - timedelta(days=200)),
    ]
    qr_codes = [{"id": 1, "user_id": 1}, {"id": 1, "user_id": 2}]
    filings = [
        *map(filing, (1, 2, 2)),
        filing(3, bank_id=None),
        filing(4, mobile_phone=None),
        filing(5, c_user=None),
    ]
    return folder_of(
        **VALID_TABLES
        | {
            "applicants": applicants,
            "loan_tasks": tasks,
            "qr_codes": qr_codes,
            "filings": filings,
        }
    )


def test_singletons_require_unique_keys_and_id(spark):
    rows = [
        (1, "a", "A"),
        (2, "b", "B"),
        (3, "b", "C"),
        (4, "d", "D"),
        (5, "e", "D"),
        (6, "f", "D"),
        (6, "b", "G"),
    ]
    df = create_dataframe(
        spark,
        "id bigint, mobile string, card string",
        [*rows, (7, None, "H"), (None, "i", "I")],
    )
    marked_df = mark_singletons(df, [["mobile"], ["card"]], "id")
    assert to_multiset(marked_df.drop(IS_SINGLETON)) == to_multiset(df)
    assert values(marked_df.filter(IS_SINGLETON), "id") == [1, 7]
    assert mark_singletons(df.limit(0), [["mobile"]], "id").isEmpty()


def test_drop_bursts_prunes_unused_columns(spark):
    df = create_dataframe(
        spark,
        "id bigint, key string, at timestamp_ntz, note string",
        [(1, "a", MONDAY, "unread")],
    )
    filtered_df = drop_bursts(df, ["key"], ["at", "id"], 180).select("id")
    assert "note" not in filtered_df._jdf.queryExecution().optimizedPlan().toString()


def test_campaign_daily_scores_skip_cooldown_shuffles_for_singletons(spark, newcomers):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        baseline = collect_task_metrics(
            spark,
            compute_daily_scores(
                ParquetFolder(spark, newcomers), WEEKLY, WEEKLY.since_start
            ).collect,
        )
        optimized = collect_task_metrics(
            spark, lambda: all_daily_scores(spark, newcomers).collect()
        )
    assert optimized["shuffled"] < baseline["shuffled"] - 5 * N_NEWCOMERS


def test_campaign_daily_scores_match_baseline_on_edge_cases(spark, oddities):
    expected = to_multiset(
        compute_daily_scores(ParquetFolder(spark, oddities), WEEKLY, WEEKLY.since_start)
    )
    assert expected and to_multiset(all_daily_scores(spark, oddities)) == expected


def test_disagreement_report_skips_singletons(spark, newcomers):
    actual = []
    metrics = collect_task_metrics(
        spark,
        lambda: actual.extend(audit_scoring_disagreement(spark, newcomers).collect()),
    )
    assert metrics["shuffled"] < 8 * N_NEWCOMERS
    assert actual == []


def test_disagreement_report_matches_full_comparison_on_edge_cases(spark, oddities):
    """Disable the minimum duration so that the survey ending before the campaign passes the audit."""
    config = replace(WEEKLY, min_survey_seconds=-(10**9))
    rewarded = RewardedRecords.during(
        ParquetFolder(spark, oddities), config, config.since_start
    )
    filings, applications, surveys = (
        compute_flags(spark, oddities, config)
        for compute_flags in (
            filing_rule_flags,
            application_cooldown_flags,
            survey_rule_flags,
        )
    )
    expected_mismatches = [
        _find_mismatches(
            "filing", filings, "is_valid", rewarded.filings, "filing_id", "created_at"
        ),
        _find_mismatches(
            "application",
            applications,
            "cooldown_kept",
            rewarded.applications,
            "task_id",
            "apply_date",
        ),
        _find_mismatches(
            "survey", surveys, "is_valid", rewarded.surveys, "task_id", "finished_at"
        ),
    ]
    actual = to_multiset(audit_scoring_disagreement(spark, oddities, config))
    assert actual == to_multiset(stacked(expected_mismatches))
    assert {("application", 1), ("survey", 6), ("survey", 13), ("filing", 3)} <= {
        row[:2] for row in actual
    }
