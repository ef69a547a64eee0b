"""Check reports against hand-calculated results on five small warehouses. All people and numbers are synthetic."""

from datetime import date, datetime, timedelta

import pytest

from fairtally.reports import REPORTS
from tests.campaign import (
    VALID_TABLES,
    MONDAY,
    applicant,
    filing,
    make_manager,
    question,
    surveyed,
    make_task,
)
from tests.support import to_multiset, encode_base64, write_tables

BANK = "甲村镇银行"
OTHER_BANK = "乙村镇银行"
RETIRED_BANK = "丙村镇银行已废弃"
DAY = MONDAY.date()
SUNDAY = date(2019, 12, 22)
NEXT_SUNDAY = date(2019, 12, 29)
# Seconds from Monday noon to the midnight that ends the week, and degrees of latitude per metre.
WEEK_ENDS = 6 * 86_400 + 43_200
METRE = 1 / 111_195


def at_second(seconds: int) -> datetime:
    return MONDAY + timedelta(seconds=seconds)


def on_day(days: int) -> datetime:
    return MONDAY + timedelta(days=days)


def make_roster_entry(manager_id: int, **overrides) -> dict:
    manager_fields = {
        "manager_name": f"经理{manager_id}",
        "account": f"{manager_id:04d}",
    }
    return {
        "bank_name": BANK,
        "manager_id": str(manager_id),
        **manager_fields,
    } | overrides


WAREHOUSES = {
    # Task 1 came from manager 2's QR code, 2 is at a retired bank, 3 is still open and 4 predates the campaign.
    "descriptions": {
        "managers": [make_manager(1), make_manager(2), make_manager(3, bank_id=2)],
        "applicants": [*map(applicant, range(1, 5)), applicant(1, id=9, name="A客户")],
        "qr_codes": [{"id": 7, "name": "集市", "user_id": 2, "label": 4}],
        "loan_products": [{"id": 5, "name": "农贷"}],
        "roster": [
            make_roster_entry(1),
            make_roster_entry(1),
            make_roster_entry(2, account="2"),
        ],
        "loan_tasks": [
            row | {"bank_pro_id": 5, "rec_amount": 800.0, "customer_name": "手填"}
            for row in (
                surveyed(1, qrcode=7, a_user_id=3),
                surveyed(2, bank_id=3, research_status=5),
                surveyed(3, research_status=2, seconds=330),
                surveyed(4, loan_apply_time=datetime(2019, 9, 19)),
            )
        ],
        "filings": [
            filing(1, name="甲", extentive52=encode_base64("13900000000")),
            filing(2, name="乙", bank_id="3", mobile_phone="%%%"),
            filing(3),
            filing(
                4,
                name="丁",
                bank_id="01",
                c_user="01",
                extentive45=None,
                real_address="null",
            ),
        ],
    },
    # Creator 1 earns two points that next week's filings revoke, 2 files in bursts, and 3 uses address variants.
    "filings": {
        "filings": [
            filing(1, WEEK_ENDS - 60),
            filing(2, WEEK_ENDS + 120),
            filing(3, 0, real_address="东村"),
            *(
                filing(
                    10 + n, WEEK_ENDS + 1000 * n, real_address="东村", extentive45="0"
                )
                for n in range(1, 10)
            ),
            *(
                filing(20 + n, second, c_user="2", real_address=None)
                for n, second in enumerate([0, 180, 361, 1000, 1100, 1200])
            ),
            *(
                filing(30 + n, c_user="3", real_address="西村1号", extentive45="0")
                for n in range(9)
            ),
            filing(
                40, c_user="3", real_address="西村 １号", mobile_phone="10000000005"
            ),
            filing(
                41,
                c_user="3",
                real_address="西村　1号",
                mobile_phone=encode_base64("10000000005"),
            ),
            filing(42, c_user="3", real_address="西村　1号"),
        ],
        "loan_tasks": [
            make_task(1, customer_id=5),
            make_task(2, on_day(3), customer_id=5),
            make_task(3, on_day(4), customer_id=5),
        ],
    },
    # Customer 1's too-short survey blocks a valid one. Applicants 2 to 4 are linked by a shared phone, then an ID card.
    "tasks": {
        "applicants": [
            applicant(1),
            applicant(2),
            applicant(3, mobile=applicant(2)["mobile"]),
            applicant(4, id_card=applicant(3)["id_card"]),
            applicant(5),
            applicant(6),
        ],
        "qr_codes": [{"id": 7, "user_id": 2}, {"id": 8, "user_id": 1}],
        "survey_questions": [question(1), question(2, g_id=2)],
        "survey_answers": [
            {"r_id": 1, "research_id": research_id} for research_id in (1, 2, 2, 3)
        ],
        "photo_answers": [
            {"question_id": 2, "research_id": 2},
            {"question_id": 1, "research_id": 2},
        ],
        "exemptions": [{"id": 1, "task_id": 1, "group_id": 2}],
        "loan_tasks": [
            surveyed(1, seconds=300),
            surveyed(2, at_second(3 * 86_400 - 301), customer_id=1, a_user_id=2),
            surveyed(3, customer_id=5, seconds=900, qrcode=7),
            make_task(4, on_day(0), customer_id=2, qrcode=7),
            make_task(5, on_day(1), customer_id=3),
            make_task(6, on_day(2), customer_id=4),
            make_task(7, customer_id=6, user_id=2, qrcode=8),
        ],
    },
    # Creators 1 and 2 share three phones, as do 2 and 10; 10 and 4 share only two.
    "rings": {
        "filings": [
            filing(100 * phone + int(creator), c_user=creator, mobile_phone=f"1{phone}")
            for creator, phones in {
                "1": [1, 2, 3],
                "2": range(1, 7),
                "10": range(4, 9),
                "4": [7, 8],
            }.items()
            for phone in phones
        ]
    },
    # Filings 1 to 3 are 15 m apart in a line, 4 has no GPS fix, and 5 and 6 are on opposite sides of the antimeridian.
    "positions": {
        "filings": [
            *(
                filing(n, longitude=110.0, latitude=30 + 15 * n * METRE)
                for n in (1, 2, 3)
            ),
            filing(4, longitude=0.0, latitude=0.0),
            filing(5, longitude=180.0, latitude=0.0),
            filing(6, longitude=-180 + 19 * METRE, latitude=0.0, real_address="null"),
            filing(7, longitude=110.0, latitude=30 + 30 * METRE, c_user="2"),
            *(
                filing(10 + n, longitude=110.0, latitude=30.0, real_address=None)
                for n in range(7)
            ),
        ]
    },
}

PHONE, FINISHED = "10000000001", at_second(600)
PASSED = (True, True, True, True)
EXPECTED = {
    ("descriptions", "application_audit"): [
        (
            1,
            BANK,
            "A客户",
            "ID1",
            PHONE,
            "经理2",
            "经理3",
            "二维码",
            "集市",
            "渠道",
            "农贷",
            DAY,
            5,
            800.0,
            7,
            True,
        ),
        (
            2,
            RETIRED_BANK,
            None,
            "ID2",
            "10000000002",
            "经理1",
            "经理1",
            "APP",
            None,
            None,
            None,
            DAY,
            5,
            None,
            None,
            True,
        ),
        (
            3,
            BANK,
            "客户",
            "ID3",
            "10000000003",
            "经理1",
            "经理1",
            "APP",
            None,
            None,
            "农贷",
            DAY,
            5,
            800.0,
            None,
            True,
        ),
    ],
    ("descriptions", "survey_audit"): [
        (
            1,
            BANK,
            "A客户",
            "ID1",
            PHONE,
            1,
            "农贷",
            "经理2",
            "经理3",
            1.0,
            10.0,
            FINISHED,
            "调查完成",
            *PASSED,
        ),
        (
            2,
            RETIRED_BANK,
            None,
            "ID2",
            "10000000002",
            2,
            None,
            "经理1",
            "经理1",
            1.0,
            10.0,
            FINISHED,
            "调查拒绝",
            *PASSED,
        ),
        (
            3,
            BANK,
            "客户",
            "ID3",
            "10000000003",
            3,
            "农贷",
            "经理1",
            "经理1",
            1.0,
            5.5,
            at_second(330),
            "2",
            *PASSED,
        ),
        (
            4,
            BANK,
            "客户",
            "ID4",
            "10000000004",
            4,
            None,
            "经理1",
            "经理1",
            1.0,
            10.0,
            FINISHED,
            "调查完成",
            *PASSED,
        ),
    ],
    ("descriptions", "valid_surveys"): [
        (
            1,
            BANK,
            "手填",
            "ID1",
            PHONE,
            1,
            "农贷",
            "经理1",
            "经理3",
            1.0,
            10.0,
            FINISHED,
            "调查完成",
        ),
        (
            2,
            None,
            None,
            None,
            None,
            2,
            None,
            None,
            None,
            1.0,
            10.0,
            FINISHED,
            "调查拒绝",
        ),
        (3, None, None, None, None, 3, None, None, None, 1.0, 5.5, at_second(330), "2"),
        (
            4,
            BANK,
            "手填",
            "ID4",
            "10000000004",
            4,
            "农贷",
            "经理1",
            "经理1",
            1.0,
            10.0,
            FINISHED,
            "调查完成",
        ),
    ],
    ("descriptions", "filing_audit"): [
        (
            1,
            BANK,
            "经理1",
            "0001",
            "甲",
            at_second(1000),
            "3,4",
            "13900000000",
            "1号",
            True,
            True,
            False,
            True,
            DAY,
            True,
        ),
        (
            2,
            None,
            "经理1",
            "0001",
            "乙",
            at_second(2000),
            "3,4",
            None,
            "2号",
            True,
            True,
            False,
            True,
            DAY,
            True,
        ),
        (
            3,
            BANK,
            "经理1",
            "0001",
            None,
            at_second(3000),
            "3,4",
            "10000000003",
            "3号",
            True,
            True,
            False,
            True,
            DAY,
            True,
        ),
        (
            4,
            None,
            None,
            None,
            "丁",
            at_second(4000),
            "-1",
            "10000000004",
            "null",
            True,
            True,
            True,
            False,
            DAY,
            False,
        ),
    ],
    ("descriptions", "valid_filings"): [
        (
            1,
            BANK,
            "经理1",
            "0001",
            "甲",
            at_second(1000),
            "3,4",
            "13900000000",
            "1号",
            1,
        ),
        (
            2,
            RETIRED_BANK,
            "经理1",
            "0001",
            "乙",
            at_second(2000),
            "3,4",
            None,
            "2号",
            1,
        ),
    ],
    ("descriptions", "points_ledger"): [
        ("application", 2, 1, 1, DAY, 3.0, 3.0),
        ("application", 3, 1, 1, DAY, 3.0, 6.0),
        *(("filing", n, 1, 1, DAY, 1.0, 6.0 + n) for n in (1, 2, 3)),
        *(
            ("survey", n, 1, 1, DAY, 4.0, balance)
            for n, balance in ((2, 13.0), (3, 17.0), (4, 21.0))
        ),
        ("application", 1, 2, 1, DAY, 3.0, 3.0),
        ("survey", 1, 3, 2, DAY, 4.0, 4.0),
    ],
    ("descriptions", "campaign_standings"): [
        (SUNDAY, 1, 1, 21.0, 21.0, 1, 1, None),
        (SUNDAY, 3, 2, 4.0, 4.0, 2, 1, None),
        (SUNDAY, 2, 1, 3.0, 3.0, 3, 2, None),
        (NEXT_SUNDAY, 1, 1, 0.0, 21.0, 1, 1, 0),
        (NEXT_SUNDAY, 3, 2, 0.0, 4.0, 2, 1, 0),
        (NEXT_SUNDAY, 2, 1, 0.0, 3.0, 3, 2, 0),
    ],
    ("descriptions", "roster_gaps"): [
        (1, BANK, "0001", 21.0, 2, 2, "listed_twice"),
        (2, BANK, "0002", 3.0, 0, 1, "mistyped"),
        (3, OTHER_BANK, "0003", 4.0, 0, 0, "not_enrolled"),
    ],
    ("descriptions", "score_detail_reconciliation"): [
        (BANK, "filing", 3, 6, 1, -2, 3),
        (BANK, "application", 3, 4, 2, -1, 1),
        (BANK, "survey", 3, 6, 2, -1, 3),
        (OTHER_BANK, "survey", 1, 0, 0, -1, -1),
        (RETIRED_BANK, "filing", 0, 0, 1, 1, 0),
        (None, "survey", 0, 0, 2, 2, 0),
    ],
    ("descriptions", "applicant_identities"): [
        (1, encode_base64("ID1"), encode_base64(PHONE), "A客户", 2, 2, 1),
        *(
            (
                1,
                encode_base64(f"ID{n}"),
                encode_base64(f"1000000000{n}"),
                "客户",
                1,
                1,
                n,
            )
            for n in (2, 3, 4)
        ),
    ],
    ("descriptions", "source_integrity_check"): [
        *(
            ("loan_tasks", column, 4, 0, 0, 0)
            for column in "bank_id user_id a_user_id customer_id bank_pro_id version_id".split()
        ),
        ("loan_tasks", "qrcode", 4, 3, 0, 0),
        ("applicants", "bank_id", 5, 0, 0, 0),
        ("managers", "bank_id", 3, 0, 0, 0),
        ("filings", "bank_id", 4, 0, 1, 1),
        ("filings", "c_user", 4, 0, 1, 1),
        ("qr_codes", "user_id", 1, 0, 0, 0),
        ("roster", "manager_id", 3, 0, 0, 0),
        ("exemptions", "task_id", 0, 0, 0, 0),
        ("survey_answers", "research_id", 19, 0, 15, 15),
        ("photo_answers", "research_id", 0, 0, 0, 0),
    ],
    ("filings", "filing_restatement"): [
        (
            1,
            "1",
            at_second(WEEK_ENDS - 60),
            SUNDAY,
            "burst",
            2,
            at_second(WEEK_ENDS + 120),
        ),
        (3, "1", MONDAY, SUNDAY, "address", 18, at_second(WEEK_ENDS + 8000)),
    ],
    ("filings", "burst_episodes"): [
        ("1", 1, at_second(WEEK_ENDS - 60), at_second(WEEK_ENDS + 120), 2),
        ("2", 20, at_second(0), at_second(180), 2),
        ("2", 23, at_second(1000), at_second(1200), 3),
    ],
    ("filings", "address_usage"): [
        (
            "1",
            "1号",
            1,
            False,
            at_second(WEEK_ENDS - 60),
            at_second(WEEK_ENDS - 60),
            None,
            None,
        ),
        (
            "1",
            "2号",
            1,
            False,
            at_second(WEEK_ENDS + 120),
            at_second(WEEK_ENDS + 120),
            None,
            None,
        ),
        (
            "1",
            "东村",
            10,
            True,
            MONDAY,
            at_second(WEEK_ENDS + 9000),
            18,
            at_second(WEEK_ENDS + 8000),
        ),
        (
            "3",
            "西村1号",
            9,
            True,
            at_second(30_000),
            at_second(38_000),
            38,
            at_second(38_000),
        ),
        ("3", "西村 １号", 1, False, at_second(40_000), at_second(40_000), None, None),
        ("3", "西村　1号", 2, False, at_second(41_000), at_second(42_000), None, None),
    ],
    ("filings", "address_variant_overuse"): [("3", "西村1号", 12, 3, 3)],
    ("filings", "phone_encoding_duplicates"): [(41, "10000000005", "3", 40, "3", True)],
    ("filings", "filing_conversion"): [
        (40, "3", 2, 3, False),
        (41, "3", 2, 3, False),
        (42, "3", None, None, None),
    ],
    ("tasks", "blocked_good_surveys"): [
        (2, "mobile", 2, 1, 1, 2, False),
        (2, "id_card", 2, 1, 1, 2, False),
    ],
    ("tasks", "survey_quality_by_manager"): [
        (1, date(2019, 12, 1), 2, 1, 1, 0, 0, 10.0, 0.75),
        (2, date(2019, 12, 1), 1, 0, 0, 0, 1, 10.0, 1.0),
    ],
    ("tasks", "question_miss_rates"): [
        (1, 1, 3, 0, 3, 0, 0, 0.0),
        (1, 2, 3, 1, 0, 1, 1, 0.5),
    ],
    ("tasks", "rejection_summary"): [
        ("application", SUNDAY, "mobile_cooldown", 7, 4, 2, 1),
        ("application", SUNDAY, "id_card_cooldown", 7, 4, 2, 1),
        ("survey", SUNDAY, "mobile_cooldown", 3, 0, 1, 0),
        ("survey", SUNDAY, "id_card_cooldown", 3, 0, 1, 0),
        ("survey", SUNDAY, "duration", 3, 0, 1, 1),
        ("survey", SUNDAY, "completion", 3, 0, 1, 1),
    ],
    ("tasks", "audit_scoring_disagreement"): [
        ("application", 6, on_day(2).date(), "invalid", True)
    ],
    ("tasks", "attribution_transfers"): [
        (1, 2, 2, 1, 6.0, 3.0),
        (2, 1, 1, 1, 3.0, -3.0),
    ],
    ("tasks", "identity_clusters"): [
        (1, 1, 1),
        (2, 2, 3),
        (3, 2, 3),
        (4, 2, 3),
        (5, 5, 1),
        (6, 6, 1),
    ],
    ("tasks", "linked_identity_repeats"): [(6, 1, 2, 4, 2)],
    ("rings", "manager_phone_rings"): [
        ("1", "1", 3, 1),
        ("2", "1", 3, 2),
        ("10", "1", 3, 1),
    ],
    ("positions", "filing_location_check"): [
        (1, "1", 9, 2, True),
        (2, "1", 3, 3, False),
        (3, "1", 2, 2, False),
        (4, "1", None, None, None),
        (5, "1", 2, 2, False),
        (7, "2", 1, 1, False),
    ],
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> dict[str, str]:
    return {
        name: write_tables(tmp_path_factory.mktemp(name), VALID_TABLES | tables)
        for name, tables in WAREHOUSES.items()
    }


@pytest.mark.parametrize(("warehouse", "report"), EXPECTED)
def test_report_matches_hand_calculated_rows(spark, folders, warehouse, report):
    assert to_multiset(REPORTS[report](spark, folders[warehouse])) == to_multiset(
        EXPECTED[warehouse, report]
    )
