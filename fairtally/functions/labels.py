"""Display labels for warehouse codes in reports."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

SURVEY_COMPLETED = 4
SURVEY_DECLINED = 5

# QR code labels: other, personal, merchant, bank material, channel, existing customer.
QR_LABELS = {0: "其他", 1: "个人", 2: "商家", 3: "银行资料", 4: "渠道", 5: "老客户"}
# The two statuses of a closed survey.
SURVEY_STATUSES = {SURVEY_COMPLETED: "调查完成", SURVEY_DECLINED: "调查拒绝"}
# Application origins: the app or a QR code scan.
ORIGIN_APP = "APP"
ORIGIN_QR_CODE = "二维码"


def look_up(key_col: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up ``key_col`` in a small mapping, returning null if there is no match."""
    return coalesce(
        *[when(key_col == key, lit(value)) for key, value in mapping.items()]
    )


def qr_label_name(label: Column) -> Column:
    """Return the display name of a QR code label, or the numeric code if it is unknown."""
    return coalesce(look_up(label, QR_LABELS), label.cast("string"))


def survey_status_name(status: Column) -> Column:
    """Return the display name of a closed survey's status, or the numeric code for any other status."""
    return coalesce(look_up(status, SURVEY_STATUSES), status.cast("string"))


def origin_name(qr_id: Column) -> Column:
    """Return an application's origin. Any non-null ``qr_id`` counts as a QR code scan, even an unknown one."""
    return when(qr_id.isNull(), ORIGIN_APP).otherwise(ORIGIN_QR_CODE)
