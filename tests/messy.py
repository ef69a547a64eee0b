"""Generate a small warehouse of messy test data. All names, phones, ID cards and corrupted values are synthetic.

Values are drawn from small pools, so key collisions are frequent. Timestamps fall on thresholds, on period
boundaries and in the hours that daylight saving skips or repeats. Any column except ``id`` may be null.
"""

import random
from datetime import datetime, timedelta

from tests.support import encode_base64

FIRST_ID = 1_800_000_000_000_000
BANK_NAMES = [
    "甲村镇银行",
    "乙村镇银行",
    "乙村镇银行",
    '丙/"村镇银行", ',
    "丁村镇银行已废弃",
    "戊商业银行",
    None,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    " 前后 ",
    "null",
    "NULL",
    'a,"b"',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    "#",
    "😀",
    "ｚ",
]
INVALID_BASE64 = ["", "####", "MTI", "/w==", "MTIz\n", "=AAA", "无"]
INVALID_TIMESTAMPS = [
    "None",
    "",
    "2019-11-31 09:00:00",
    "2019-12-17T10:00:00",
    "2019-12-17",
    "2019-12-17 24:00:00",
    "2019-12-7 1:02:03",
]
SEASONS = ["3,4"] * 12 + [
    "",
    "-1",
    "0",
    "1,2,3,4,5,6,7,8,9,10,11,12",
    "0,1,2,3,4,5,6,7,8,9,10,11,12",
    "12,11",
]
BOUNDARY_TIMESTAMPS = [
    datetime(2019, 9, 1),
    datetime(2019, 9, 20),
    datetime(2019, 11, 1),
    datetime(2019, 11, 3, 2),
    datetime(2019, 11, 18),
    datetime(2019, 11, 29, 2, 30),
    datetime(2019, 12, 1),
    datetime(2019, 12, 16),
    datetime(2019, 12, 19, 12),
    datetime(2019, 12, 23),
    datetime(2020, 3, 8, 2),
]


class _RandomDataGenerator(random.Random):
    def id_below(self, count: int) -> int:
        """Return an existing id or, occasionally, one just past the valid range."""
        return FIRST_ID + self.randrange(count + max(1, count // 20))

    def id_text(self, count: int) -> str:
        id_str = str(self.id_below(count))
        return self.choice(
            [id_str] * 20
            + [
                "-1",
                "-9999",
                "sys_import",
                "",
                f"0{id_str}",
                f" {id_str}",
                f"{id_str}\n",
                "9" * 20,
            ]
        )

    def name(self) -> str:
        return self.choice(["甲", "乙", "丙", "丁"] * 6 + EDGE_CASE_STRINGS)

    def phone(self, pool_size: int) -> str:
        return f"1{self.randrange(pool_size):010d}"

    def moment(self) -> datetime:
        seconds = self.choice(
            [
                0,
                1,
                -1,
                90,
                180,
                -180,
                181,
                361,
                3599,
                3600,
                self.randrange(-400_000, 400_000),
            ]
        )
        offset = timedelta(
            days=self.choice([0, 0, 0, 0, 99, 100, 200]), seconds=seconds
        )
        return (
            self.choice(BOUNDARY_TIMESTAMPS)
            + offset
            + timedelta(microseconds=self.choice([0, 1, 999_999]))
        )

    def with_nulls(self, row: dict) -> dict:
        return {
            name: None if self.random() < 0.03 else value for name, value in row.items()
        }


def _generate_task(rng: _RandomDataGenerator, index: int) -> dict:
    finished_at = rng.moment()
    return {
        "bank_id": rng.choice(
            [FIRST_ID, FIRST_ID, -9999, *(FIRST_ID + bank for bank in range(8))]
        ),
        "user_id": rng.id_below(20),
        "a_user_id": rng.id_below(20),
        "qrcode": rng.choice([None, rng.id_below(14), rng.id_below(14)]),
        "customer_id": rng.choice([FIRST_ID, rng.id_below(300), rng.id_below(300)]),
        "customer_name": rng.name(),
        "pro_id": rng.randrange(3),
        "bank_pro_id": rng.id_below(4),
        "loan_apply_id": rng.randrange(600),
        "loan_apply_time": rng.moment(),
        "m_state": rng.choice([5] * 9 + [3]),
        "rec_amount": rng.choice([0.0, -0.0, 1000.0, 25_000.5, 90_000.0]),
        "research_apply_id": rng.choice([index] * 5 + [index // 2]),
        "research_apply_time": finished_at
        - timedelta(seconds=rng.choice([-5, 0, 300, 300.9, 301, 600, 900, 4000])),
        "research_over_time": finished_at,
        "research_status": rng.choice([4, 4, 5, 2]),
        "version_id": rng.choice([1, 1, 2, 2, 3, 4]),
    }


def _generate_filing(rng: _RandomDataGenerator) -> dict:
    phone = rng.choice(["11111111111", *[rng.phone(900)] * 8])
    created_at = rng.choice(
        [
            rng.moment(),
            rng.choice(BOUNDARY_TIMESTAMPS)
            + timedelta(seconds=rng.randrange(-20_000, 20_000)),
        ]
    )
    street = f"{rng.randrange(8)}号"
    return {
        "name": rng.name(),
        "bank_id": rng.choice([str(FIRST_ID), rng.id_text(7)]),
        "c_date": rng.choice([str(created_at)] * 60 + INVALID_TIMESTAMPS),
        "c_user": rng.id_text(20),
        "mobile_phone": rng.choice(
            [phone] * 30 + [encode_base64(phone)] * 20 + INVALID_BASE64
        ),
        "extentive52": rng.choice(
            [None] * 8 + [encode_base64(phone) + "\n", rng.phone(900)]
        ),
        "extentive45": rng.choice(SEASONS),
        "data_source": rng.choice(["0"] * 15 + ["1"]),
        "real_address": rng.choice(
            [street] * 30
            + ["1号"] * 5
            + ["１号", "1　号\t", "undefined", *EDGE_CASE_STRINGS]
        ),
    }


def _generate_applicant(rng: _RandomDataGenerator) -> dict:
    return {
        "bank_id": FIRST_ID + rng.randrange(2),
        "name": rng.choice([rng.name()] * 12 + ["测试甲"]),
        "id_card": rng.choice(
            [encode_base64(f"ID{rng.randrange(200)}")] * 80 + INVALID_BASE64
        ),
        "mobile": rng.choice([encode_base64(rng.phone(200))] * 80 + INVALID_BASE64),
    }


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)

    def with_primary_key(rows: list[dict], key: str = "id") -> list[dict]:
        rows = [
            rng.with_nulls(row) | {key: FIRST_ID + index}
            for index, row in enumerate(rows)
        ]
        return rng.sample(rows, len(rows))

    def with_duplicates(rows: list[dict]) -> list[dict]:
        rows = [rng.with_nulls(row) for row in rows]
        return rng.sample(rows, len(rows)) + rng.sample(rows, len(rows) // 8)

    # Cover question ids on both sides of zero and of the bitmap word boundaries.
    question_ids = [-65, -1, 0, 63, 64, 2**40, 2**63 - 1]
    question_flags = {
        "enable": 1,
        "is_required": True,
        "is_entry": True,
        "statement_type": 0,
        "group_enable": True,
    }
    banks = [
        {"id": FIRST_ID + index, "name": name} for index, name in enumerate(BANK_NAMES)
    ]
    managers = with_primary_key(
        [
            {
                "user_name": rng.name(),
                "bank_id": FIRST_ID + rng.randrange(6),
                "account": f"{rng.randrange(9):04d}",
            }
            for _ in range(20)
        ]
    )
    bank_names = {bank["id"]: bank["name"] for bank in banks}
    roster = [
        {
            "bank_id": rng.id_text(7),
            "bank_name": bank_names.get(manager["bank_id"]),
            "manager_id": rng.choice([str(manager["id"])] * 5 + ["1.80000E+15"]),
            "manager_name": rng.name(),
            "account": rng.choice([manager["account"]] * 6 + ["7"]),
        }
        for manager in managers[2:]
    ]
    exemptions = [
        {"task_id": rng.id_below(1200)}
        | rng.choice(
            [{"xy_id": rng.choice(question_ids)}, {"group_id": rng.randrange(4)}]
        )
        for _ in range(900)
    ]
    events = [
        {
            "ts": rng.moment(),
            "user_id": rng.randrange(12),
            "event_type": rng.choice(["signup", "purchase", "", "null", "Signup"]),
        }
        for _ in range(500)
    ]
    return {
        "banks": [*banks, {"id": -9999, "name": "无村镇银行"}],
        "managers": managers,
        "roster": [*with_duplicates(roster), {}],
        "loan_products": with_primary_key([{"name": rng.name()} for _ in range(4)]),
        "qr_codes": with_primary_key(
            [
                {
                    "name": rng.name(),
                    "user_id": rng.id_below(20),
                    "label": label,
                    "c_time": rng.moment(),
                }
                for label in (0, 1, 2, 3, 9, -1, *[4, 5] * 4)
            ]
        ),
        "applicants": with_primary_key([_generate_applicant(rng) for _ in range(300)]),
        "loan_tasks": with_primary_key(
            [_generate_task(rng, index) for index in range(1200)]
        ),
        "filings": with_primary_key([_generate_filing(rng) for _ in range(2000)]),
        "survey_questions": with_duplicates(
            [
                {
                    "xy_id": question_id,
                    "g_id": rng.randrange(3),
                    "version_id": version,
                    **question_flags,
                    "enable": int(version < 3),
                }
                for version in (1, 2, 3)
                for question_id in question_ids + question_ids[:2]
            ]
        ),
        "exemptions": [
            row | {"id": index // 2}
            for index, row in enumerate(with_duplicates(exemptions))
        ],
        "survey_answers": with_duplicates(
            [
                {"r_id": question_id, "research_id": survey_id}
                for survey_id in range(1250)
                for question_id in [*question_ids, 5]
                if rng.random() < 0.9
            ]
        ),
        "photo_answers": with_duplicates(
            [
                {"question_id": question_id, "research_id": survey_id}
                for survey_id in range(1250)
                for question_id in question_ids
                if rng.random() < 0.4
            ]
        ),
        "orders": with_primary_key(
            [
                {"o_custkey": rng.randrange(20), "o_orderdate": rng.moment()}
                for _ in range(400)
            ],
            "o_orderkey",
        ),
        "events": [
            row | {"event_id": index % 450}
            for index, row in enumerate(with_duplicates(events))
        ],
    }
