"""Test campaign rule boundaries against hand-calculated results. All people and numbers are synthetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from fairtally.analysis.sensitivity import (
    cooldown_sensitivity,
    filing_threshold_sensitivity,
)
from fairtally.config import MONTHLY, WEEKLY, Period
from fairtally.plans.applications import scored_applications
from fairtally.plans.completion import survey_completion
from fairtally.plans.details import valid_applications
from fairtally.plans.filings import filing_rule_flags, scored_filings
from fairtally.plans.leaderboards import bank_ranking, manager_ranking
from fairtally.plans.milestones import (
    qr_milestones,
    qr_month_applications,
    qr_month_report,
)
from fairtally.plans.scores import daily_scores
from fairtally.plans.surveys import scored_surveys, survey_rule_flags
from fairtally.plans.tasks import eligible_tasks
from tests.campaign import (
    BANKS,
    VALID_TABLES,
    MONDAY,
    applicant,
    filing,
    make_manager,
    question,
    surveyed,
    make_task,
)
from tests.support import to_multiset, index_by_key, encode_base64, values

DECEMBER = replace(MONTHLY, period=Period.month_of(date(2019, 12, 1)))


@pytest.fixture
def campaign(folder_of):
    """Return a factory that builds a warehouse from valid default tables and the given overrides."""
    return lambda **overrides: folder_of(**VALID_TABLES | overrides)


def test_eligibility(spark, campaign):
    tasks = [
        make_task(1),
        make_task(2, bank_id=3),
        make_task(3, datetime(2019, 9, 1)),
        make_task(4, datetime(2019, 8, 31, 23, 59, 59, 999_999)),
        make_task(5, m_state=4),
        make_task(6, bank_id=4),
        make_task(7, bank_id=-9999),
        make_task(8),
        make_task(9),
        make_task(10),
    ]
    applicants = [
        *map(applicant, range(1, 8)),
        applicant(8, name="某测试户"),
        applicant(9, name=None),
    ]
    folder = campaign(loan_tasks=tasks, applicants=applicants)
    assert values(eligible_tasks(spark, folder), "task_id") == [1, 2, 3]
    assert values(valid_applications(spark, folder), "task_id") == [1, 7, 8, 9]


def test_scanned_qr_code_determines_manager_without_fallback(spark, campaign):
    tasks = [
        surveyed(1),
        surveyed(2, qrcode=7),
        surveyed(3, qrcode=8),
        surveyed(4, qrcode=404),
    ]
    folder = campaign(loan_tasks=tasks, qr_codes=[{"id": 7, "user_id": 2}, {"id": 8}])
    assert index_by_key(eligible_tasks(spark, folder), "task_id", "manager_id") == {
        1: 1,
        2: 2,
        3: None,
        4: None,
    }
    assert values(scored_applications(spark, folder), "task_id") == [1, 2]
    assert values(scored_surveys(spark, folder), "task_id") == [1, 2, 3, 4]


def test_pre_campaign_tasks_block_applications_but_not_surveys(spark, campaign):
    timestamps = [datetime(2019, 9, 10, 12), MONDAY, datetime(2019, 12, 19, 12)]
    folder = campaign(
        loan_tasks=[
            surveyed(task_id, ts, customer_id=1)
            for task_id, ts in enumerate(timestamps, 1)
        ]
    )
    assert values(scored_applications(spark, folder), "task_id") == [3]
    assert values(scored_surveys(spark, folder), "task_id") == [2]


def test_invalid_survey_blocks_later_valid_survey(spark, campaign):
    tasks = [
        surveyed(1, seconds=60),
        surveyed(2, MONDAY + timedelta(days=10), customer_id=1),
    ]
    assert values(scored_surveys(spark, campaign(loan_tasks=tasks)), "task_id") == []


def test_survey_thresholds_are_exclusive_and_use_whole_seconds(spark, campaign):
    tasks = [
        surveyed(1, seconds=300),
        surveyed(2, seconds=301),
        surveyed(3, MONDAY + timedelta(seconds=0.1), seconds=300.8),
        surveyed(4, MONDAY + timedelta(seconds=0.9), seconds=300.2),
        surveyed(5, seconds=301, version_id=2),
    ]
    flags_df = survey_rule_flags(spark, campaign(loan_tasks=tasks))
    assert index_by_key(
        flags_df, "task_id", "duration_ok", "completion_ok", "is_valid"
    ) == {
        1: (False, True, False),
        2: (True, True, True),
        3: (False, True, False),
        4: (True, True, True),
        5: (True, None, False),
    }


def test_finish_rate_with_photos_and_exemptions(spark, campaign):
    not_required = [
        {"enable": 0},
        {"is_required": False},
        {"is_entry": None},
        {"statement_type": 1},
        {"group_enable": None},
    ]
    questions = [
        *map(question, range(1, 22)),
        question(22, g_id=2),
        question(20, g_id=2),
        question(1),
    ]
    folder = campaign(
        loan_tasks=[surveyed(1), surveyed(2), surveyed(3, version_id=2)],
        survey_questions=questions
        + [
            question(question_id, **overrides)
            for question_id, overrides in enumerate(not_required, 30)
        ],
        exemptions=[
            {"id": 1, "task_id": 1, "xy_id": 21},
            {"id": 1, "task_id": 1, "group_id": 2},
        ],
        survey_answers=[
            {"r_id": question_id, "research_id": 1}
            for question_id in (*range(1, 19), 1, 21, 30)
        ],
        photo_answers=[
            {"question_id": question_id, "research_id": 1}
            for question_id in (18, 19, 19)
        ],
    )
    rates = index_by_key(
        survey_completion(spark, folder),
        "research_apply_id",
        "n_required",
        "n_answered",
        "finish_rate",
    )
    assert rates == {1: (20, 19, 0.95), 2: (22, 0, 0.0)}
    assert values(scored_surveys(spark, folder), "task_id") == []


def test_only_first_filings_form_bursts_regardless_of_season(spark, campaign):
    duplicate = filing(3, 1060, mobile_phone=filing(1)["mobile_phone"])
    flags_df = filing_rule_flags(
        spark, campaign(filings=[filing(1, 0), filing(2, 1000), duplicate])
    )
    assert index_by_key(flags_df, "filing_id", "is_first", "spacing_ok") == {
        1: (True, True),
        2: (True, True),
        3: (False, None),
    }
    bad_season_folder = campaign(
        filings=[filing(1, 0), filing(2, 1000), filing(3, 1060, extentive45="0")]
    )
    assert values(scored_filings(spark, bad_season_folder), "filing_id") == [1]


def test_phone_deduplication_uses_stored_value_and_includes_null_creators(
    spark, campaign
):
    phone = filing(1)["mobile_phone"]
    filings = [
        filing(1, c_user=None),
        filing(2, extentive52=phone),
        filing(3, mobile_phone=encode_base64(phone)),
    ]
    assert values(scored_filings(spark, campaign(filings=filings)), "filing_id") == [3]


def test_bursts_span_period_boundaries(spark, campaign):
    timestamps = [
        "2019-12-15 23:59:00",
        "2019-12-16 00:02:00",
        "2019-12-19 12:00:00",
        "2019-12-22 23:58:00",
        "2019-12-23 00:01:00",
    ]
    folder = campaign(
        filings=[
            filing(filing_id, c_date=ts) for filing_id, ts in enumerate(timestamps)
        ]
    )
    assert index_by_key(daily_scores(spark, folder), "day", "filings") == {
        date(2019, 12, 19): 1
    }


def test_ninth_use_invalidates_address_even_if_it_is_a_later_duplicate(spark, campaign):
    at_limit = [filing(filing_id, real_address="") for filing_id in range(1, 9)]
    over_limit = [filing(filing_id, real_address="东村") for filing_id in range(11, 19)]
    ninth_use = filing(
        19,
        real_address="东村",
        mobile_phone=over_limit[0]["mobile_phone"],
        c_date="2020-04-01 00:00:00",
    )
    missing_address = [
        filing(filing_id, real_address=address)
        for filing_id, address in enumerate([None, "null", "undefined"], 21)
    ]
    folder = campaign(
        filings=[
            *at_limit,
            *over_limit,
            ninth_use,
            *missing_address,
            filing(30, real_address="东村", c_user="2"),
        ]
    )
    assert values(scored_filings(spark, folder), "filing_id") == [*range(1, 9), 30]
    assert index_by_key(daily_scores(spark, folder), "manager_id", "points") == {
        1: 8,
        2: 1,
    }
    assert (
        len(
            values(
                scored_filings(spark, folder, replace(WEEKLY, max_address_uses=9)),
                "filing_id",
            )
        )
        == 17
    )


def test_seasons_are_compared_by_exact_string_match(spark, campaign):
    months = [str(month) for month in range(1, 13)]
    seasons = [
        None,
        "-1",
        "0",
        ",".join(months),
        ",".join(["0", *months]),
        "3,4",
        "",
        ",".join(reversed(months)),
    ]
    folder = campaign(
        filings=[
            filing(filing_id, extentive45=season)
            for filing_id, season in enumerate(seasons)
        ]
    )
    assert values(scored_filings(spark, folder), "filing_id") == [5, 6, 7]


def make_qr_scan_tasks(qr_id: int, first_id: int) -> list[dict]:
    timestamps = [
        datetime(2019, 11, 30),
        datetime(2019, 12, 1),
        datetime(2019, 12, 17),
        datetime(2019, 12, 20),
    ]
    return [
        make_task(task_id, ts, qrcode=qr_id)
        for task_id, ts in enumerate(timestamps, first_id)
    ]


def test_milestones_reset_monthly_and_require_new_qr_code(spark, campaign):
    qr_codes = [
        {"id": 1, "user_id": 1, "label": 4, "c_time": datetime(2019, 9, 20)},
        {"id": 2, "user_id": 2, "label": 5, "c_time": datetime(2019, 9, 20)},
        {
            "id": 3,
            "user_id": 3,
            "label": 4,
            "c_time": datetime(2019, 9, 19, 23, 59, 59),
        },
    ]
    blocked_task = make_task(13, datetime(2020, 1, 5), qrcode=1, customer_id=1)
    folder = campaign(
        loan_tasks=[
            *make_qr_scan_tasks(1, 1),
            *make_qr_scan_tasks(2, 5),
            *make_qr_scan_tasks(3, 9),
            blocked_task,
        ],
        qr_codes=qr_codes,
    )
    milestone_dates = index_by_key(qr_milestones(spark, folder), "kind", "reached_on")
    assert milestone_dates == {
        "channel": date(2019, 12, 17),
        "referral": date(2019, 12, 20),
    }
    monthly_df = qr_month_report(spark, folder).filter("qr_id = 1")
    assert index_by_key(monthly_df, "apply_month", "n_valid", "qualified") == {
        11: (1, False),
        12: (3, True),
        1: (0, False),
    }
    assert values(
        qr_month_applications(spark, folder).filter("apply_month = 1"), "task_id"
    ) == [None]
    mid_month_df = (
        daily_scores(spark, folder, replace(MONTHLY, period=WEEKLY.period))
        .groupBy("manager_id")
        .sum("points")
    )
    assert to_multiset(mid_month_df) == to_multiset([(1, 8.5), (2, 8.5)])


def test_points_by_mode(spark, campaign):
    qr_codes = [
        {"id": label, "user_id": 1, "label": label, "c_time": MONDAY}
        for label in (4, 5)
    ]
    tasks = [
        surveyed(1, qrcode=4),
        make_task(2, qrcode=4),
        make_task(3, qrcode=5),
        make_task(4, qrcode=5),
        make_task(5, qrcode=5),
    ]
    folder = campaign(
        loan_tasks=tasks, qr_codes=qr_codes, filings=[filing(1), filing(2)]
    )
    assert values(daily_scores(spark, folder), "points") == [2 * 1 + 5 * 3 + 4]
    assert values(daily_scores(spark, folder, DECEMBER), "points") == [
        2 * 1 + 5 * 3 + 4 + 2.5 + 2.5
    ]


def test_scoring_requires_managers_own_bank_to_be_active(spark, campaign):
    tasks = [make_task(1, bank_id=3), make_task(2, user_id=2)]
    folder = campaign(
        loan_tasks=tasks, managers=[make_manager(1), make_manager(2, bank_id=3)]
    )
    assert index_by_key(daily_scores(spark, folder), "manager_id", "points") == {1: 3}


def test_ranking_includes_zero_point_managers_and_excludes_those_not_on_roster(
    spark, campaign
):
    managers = [
        make_manager(1),
        make_manager(2),
        make_manager(3),
        make_manager(4, bank_id=2),
        make_manager(5),
    ]
    creators = [1] * 10 + [2] * 10 + [4] * 7 + [5] * 50
    roster = [
        {
            "bank_name": BANKS[manager["bank_id"] - 1]["name"],
            "account": manager["account"],
        }
        for manager in managers[:4]
    ]
    filings = [
        filing(filing_id, c_user=str(creator))
        for filing_id, creator in enumerate(creators)
    ]
    folder = campaign(managers=managers, roster=roster, filings=filings)
    manager_ranks = index_by_key(
        manager_ranking(spark, folder),
        "account",
        "points",
        "overall_rank",
        "rank_in_bank",
    )
    assert manager_ranks == {
        "0001": (10, 1, 1),
        "0002": (10, 1, 1),
        "0003": (0, 4, 3),
        "0004": (7, 3, 1),
    }
    bank_ranks = index_by_key(
        bank_ranking(spark, folder), "bank_name", "mean_points", "bank_rank"
    )
    assert bank_ranks == {"乙村镇银行": (7, 1), "甲村镇银行": (20 / 3, 2)}


def test_scored_counts_match_sensitivity_reports_for_custom_thresholds(spark, messy):
    config = replace(WEEKLY, cooldown_days=30, burst_seconds=60, max_address_uses=16)
    expected_counts = values(
        cooldown_sensitivity(spark, messy).filter("cooldown_days = 30"), "n_scored"
    )
    assert scored_applications(spark, messy, config).count() == sum(expected_counts)
    sensitivity_df = filing_threshold_sensitivity(spark, messy).filter(
        "burst_seconds = 60 AND max_address_uses = 16"
    )
    assert [scored_filings(spark, messy, config).count()] == values(
        sensitivity_df, "n_scored"
    )


def test_multi_day_burst_threshold_extends_lookback_beyond_period(spark, campaign):
    folder = campaign(
        filings=[
            filing(1, c_date="2019-12-13 23:00:00"),
            filing(2, c_date="2019-12-16 01:00:00"),
        ]
    )
    assert (
        daily_scores(spark, folder, replace(WEEKLY, burst_seconds=50 * 3600)).count()
        == 0
    )
    assert (
        daily_scores(
            spark, folder, replace(WEEKLY, burst_seconds=50 * 3600 - 1)
        ).count()
        == 1
    )


def test_pre_campaign_period_has_no_scores(spark, messy):
    assert (
        daily_scores(
            spark, messy, replace(WEEKLY, period=Period.week_of(date(2019, 9, 2)))
        ).count()
        == 0
    )
