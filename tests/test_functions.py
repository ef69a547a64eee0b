"""Test column expressions on valid and malformed values. All test data is synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import bit_count, bit_or, col, lit

from fairtally.config import WEEKLY
from fairtally.functions import bitmaps, labels, text, times
from tests.support import encode_base64, create_dataframe, spark_settings


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark):
    def assert_mapping(column_fn, data_type: str, expected: dict) -> None:
        df = create_dataframe(
            spark, f"value {data_type}", [(value,) for value in expected]
        )
        assert dict(df.select("value", column_fn(col("value"))).collect()) == expected

    with spark_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_parse_time_is_strict_and_truncates_to_seconds(check):
    valid_cases = {
        "2019-12-16 10:05:00.999": datetime(2019, 12, 16, 10, 5),
        "2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59),
        "2020-03-08 02:30:00": datetime(2020, 3, 8, 2, 30),
    }
    invalid_inputs = [
        None,
        "",
        "None",
        "2019-11-31 09:00:00",
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2019-12-16",
        "2019-12-16T10:00:00",
        " 2019-12-16 10:00:00",
        "2019-12-16 24:00:00",
        "2019-12-16 10:00:60",
        "2019-1-6 1:02:03",
    ]
    check(times.parse_time, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_whole_seconds_floors_fractional_seconds(check):
    timestamps = [
        datetime(2020, 3, 8, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(9999, 12, 31),
    ]
    check(
        times.whole_seconds,
        "timestamp_ntz",
        {None: None} | {ts: ts.replace(microsecond=0) for ts in timestamps},
    )


def test_seconds_between_ignores_dst_transitions(check):
    midnight = lit("2020-03-08").cast("timestamp_ntz")
    expected = {
        datetime(2020, 3, 8, 2, 30): 9_000,
        datetime(2020, 3, 9): 86_400,
        datetime(2020, 3, 7, 23, 59): -60,
    }
    check(lambda ts: times.seconds_between(midnight, ts), "timestamp_ntz", expected)


def test_period_bounds_are_inclusive(check):
    expected = {
        datetime(2019, 12, 15, 23, 59, 59): False,
        datetime(2019, 12, 16): True,
        datetime(2019, 12, 22, 23, 59, 59, 999_999): True,
        datetime(2019, 12, 23): False,
    }
    check(lambda ts: times.during(ts, WEEKLY.period), "timestamp_ntz", expected)


def test_week_end_returns_same_or_next_sunday(check):
    check(
        times.week_end,
        "date",
        {
            date(2019, 12, 22): date(2019, 12, 22),
            date(2019, 12, 23): date(2019, 12, 29),
        },
    )


def test_decode_base64_decodes_entire_value_or_returns_null(check):
    long_text = "长" * 20_000
    valid_cases = {
        encode_base64("证件 1 "): "证件 1 ",
        "": "",
        " \n": "",
        "MT\r\nIz\t": "123",
        "MQ==": "1",
        encode_base64(long_text): long_text,
    }
    invalid_inputs = [
        None,
        "!!!!",
        "MTI",
        "MQ=",
        "M===",
        "====",
        "MQ==MQ==",
        "/w==",
        "5Lg=",
        "-_-_",
        "MTIz\x0b",
        "无",
    ]
    check(text.decode_base64, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_readable_phone_accepts_plain_text_or_base64(check):
    expected = {
        "MTAwMDAwMDAwMDE=": "10000000001",
        "10000000001": "10000000001",
        "1?": "1?",
        None: None,
        "!!!!": None,
    }
    check(text.readable_phone, "string", expected)


def test_id_parsing_requires_canonical_integer_format(check):
    valid_cases = {"0": 0, "42": 42, "-9999": -9999, str(2**63 - 1): 2**63 - 1}
    check(
        text.spelled_id,
        "string",
        valid_cases
        | dict.fromkeys(
            ["042", "+42", " 42", "42\n", "-0", "4.0", "４", "", str(2**63)]
        ),
    )


def test_parse_key_allows_leading_zeros_and_at_most_18_digits(check):
    valid_cases = {"042": 42, "-0": 0, "9" * 18: 10**18 - 1}
    check(
        text.parse_key,
        "string",
        valid_cases
        | dict.fromkeys(["1" * 19, "1.80000E+15", "42 ", "42\n", "-", None]),
    )


def test_null_if_blank_matches_only_exact_placeholders(check):
    check(
        text.null_if_blank,
        "string",
        {"null": None, "undefined": None, None: None, "NULL": "NULL", "": ""},
    )


def test_canonical_address_only_removes_whitespace_and_normalizes_full_width_digits(
    check,
):
    check(
        text.canonical_address,
        "string",
        {" 东\N{IDEOGRAPHIC SPACE}村\t１０9号\r\n": "东村109号", "Ａb": "Ａb", " ": ""},
    )


def test_labels_fall_back_to_numeric_code(check):
    check(
        labels.qr_label_name,
        "int",
        {0: "其他", 4: "渠道", 5: "老客户", 9: "9", -1: "-1", None: None},
    )
    check(
        labels.survey_status_name,
        "int",
        {4: "调查完成", 5: "调查拒绝", 2: "2", None: None},
    )
    check(labels.origin_name, "bigint", {None: "APP", 7: "二维码"})


def test_bitmap_assigns_unique_bit_per_id(spark):
    ids = [(value,) for value in (*range(-130, 130), -(2**63), 2**63 - 1)]
    id_col = col("id")
    grouped_by_word = create_dataframe(spark, "id bigint", ids * 2).groupBy(
        bitmaps.word_index(id_col)
    )
    bit_counts_df = grouped_by_word.agg(
        bit_count(bit_or(bitmaps.bit_mask(id_col))).alias("size")
    )
    assert sum(row.size for row in bit_counts_df.collect()) == len(ids)
