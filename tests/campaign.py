"""Test row factories whose defaults pass every rule. All people and numbers are fictional."""

from datetime import datetime, timedelta

from tests.support import encode_base64

MONDAY = datetime(2019, 12, 16, 12)
BANKS = [
    {"id": 1, "name": "甲村镇银行"},
    {"id": 2, "name": "乙村镇银行"},
    {"id": 3, "name": "丙村镇银行已废弃"},
    {"id": 4, "name": "丁商业银行"},
    {"id": -9999, "name": "无村镇银行"},
]


def applicant(number: int, **changes) -> dict:
    pii_fields = {
        "id_card": encode_base64(f"ID{number}"),
        "mobile": encode_base64(f"1{number:010d}"),
    }
    return {"id": number, "bank_id": 1, "name": "客户", **pii_fields} | changes


def make_manager(number: int, bank_id: int = 1) -> dict:
    return {
        "id": number,
        "user_name": f"经理{number}",
        "bank_id": bank_id,
        "account": f"{number:04d}",
    }


def question(number: int, **changes) -> dict:
    flags = {
        "enable": 1,
        "is_required": True,
        "is_entry": True,
        "statement_type": 0,
        "group_enable": True,
    }
    return {"xy_id": number, "g_id": 1, "version_id": 1, **flags} | changes


def make_task(number: int, at: datetime = MONDAY, **changes) -> dict:
    keys = {
        "id": number,
        "bank_id": 1,
        "user_id": 1,
        "customer_id": number,
        "loan_apply_id": number,
    }
    return {**keys, "loan_apply_time": at, "m_state": 5} | changes


def surveyed(
    number: int, at: datetime = MONDAY, seconds: float = 600, **changes
) -> dict:
    timestamps = {
        "research_apply_time": at,
        "research_over_time": at + timedelta(seconds=seconds),
    }
    return (
        make_task(
            number,
            at,
            a_user_id=1,
            research_apply_id=number,
            version_id=1,
            research_status=4,
            **timestamps,
        )
        | changes
    )


def filing(number: int, second: int | None = None, **changes) -> dict:
    created_at = MONDAY + timedelta(seconds=number * 1000 if second is None else second)
    details = {
        "mobile_phone": f"1{number:010d}",
        "extentive45": "3,4",
        "real_address": f"{number}号",
    }
    return {
        "id": number,
        "bank_id": "1",
        "c_user": "1",
        "c_date": str(created_at),
        "data_source": "0",
        **details,
    } | changes


VALID_TABLES = {
    "banks": BANKS,
    "managers": [make_manager(1), make_manager(2)],
    "applicants": [applicant(number) for number in range(1, 20)],
    "survey_questions": [question(1)],
    "survey_answers": [{"r_id": 1, "research_id": number} for number in range(1, 20)],
}
