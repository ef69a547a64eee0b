"""Test the cooldown operator against a row-by-row reference implementation."""

import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from fairtally.config import Period
from fairtally.operators.cooldown import Cooldown, Grain, sweep_cooldowns
from tests.support import index_by_key, create_dataframe, values

START = datetime(2019, 9, 20, 10)
COLUMNS = "id bigint, mobile string, card string, at timestamp_ntz"
BOTH_KEYS = {"mobile": ["mobile"], "card": ["card"]}
HUNDRED_DAY_COOLDOWN = Cooldown(100, "at", "id")


def make_rows_from_day_offsets(*rows: tuple) -> list[tuple]:
    return [
        (row_id, mobile, card, START + timedelta(days=day))
        for row_id, (mobile, card, day) in enumerate(rows, 1)
    ]


def walk(
    rows: list[tuple], key_index: int, days: int, grain: Grain
) -> dict[int, tuple]:
    """Apply the cooldown row by row, mapping each id to (kept flag, days since the last kept row, that row's id)."""
    flags_by_id, last_kept = {}, {}
    for row in sorted(
        (row for row in rows if row[key_index] is not None and row[3]),
        key=lambda row: (row[3], row[0]),
    ):
        previous = last_kept.get(row[key_index])
        if previous is None:
            flags_by_id[row[0]] = (True, None, None)
        else:
            gap_days = (
                row[3].date() - previous[3].date()
                if grain is Grain.CALENDAR
                else row[3] - previous[3]
            ).days
            flags_by_id[row[0]] = (gap_days >= days, gap_days, previous[0])
        if flags_by_id[row[0]][0]:
            last_kept[row[key_index]] = row
    return flags_by_id


def cascade(rows: list[tuple], days: int, grain: Grain) -> list[int]:
    for key_index in (1, 2):
        flags_by_id = walk(rows, key_index, days, grain)
        rows = [row for row in rows if flags_by_id.get(row[0], [False])[0]]
    return sorted(row[0] for row in rows)


def collect_cooldown_flags(
    cooldown: Cooldown, df, key_col: str = "mobile"
) -> dict[int, tuple]:
    flagged_df = cooldown.flag(df, {key_col: [key_col]}).withColumn(
        "previous_id", col(f"{key_col}_previous.id")
    )
    return index_by_key(
        flagged_df, "id", f"{key_col}_kept", f"{key_col}_gap_days", "previous_id"
    )


def generate_skewed_rows(seed: int) -> list[tuple]:
    """Generate one hot key with a third of the rows, many rare keys, and timestamps near hour and day boundaries."""
    rng = random.Random(seed)

    def random_key() -> str | None:
        return rng.choice(
            [
                "hot",
                str(rng.randrange(40)),
                rng.choice([None, "", str(rng.randrange(600))]),
            ]
        )

    def random_timestamp() -> datetime | None:
        seconds = rng.choice([0, 1, 1799, 3599, rng.randrange(3600)])
        timestamp = START + timedelta(
            days=rng.randrange(24), hours=rng.choice([0, 0, 1, 13, 14]), seconds=seconds
        )
        return None if rng.random() < 0.02 else timestamp

    return [
        (row_id, random_key(), random_key(), random_timestamp())
        for row_id in rng.sample(range(3000), 3000)
    ]


def test_rejected_rows_do_not_reset_cooldown(spark):
    df = create_dataframe(
        spark,
        COLUMNS,
        make_rows_from_day_offsets(
            *[("A", "X", day) for day in (0, 60, 120, 219, 220)]
        ),
    )
    expected = {
        1: (True, None, None),
        2: (False, 60, 1),
        3: (True, 120, 1),
        4: (False, 99, 3),
        5: (True, 100, 3),
    }
    assert collect_cooldown_flags(HUNDRED_DAY_COOLDOWN, df) == expected
    counts_df = HUNDRED_DAY_COOLDOWN.filter_with_counts(df, ["mobile"])
    assert index_by_key(counts_df, "id", "gap_days", "n_blocked") == {
        1: (None, 1),
        3: (120, 1),
        5: (100, 0),
    }


@pytest.mark.parametrize(
    ("grain", "second_at", "kept"),
    [
        (Grain.CALENDAR, datetime(2019, 12, 28, 23, 59, 59), [1]),
        (Grain.CALENDAR, datetime(2019, 12, 29, 9), [1, 2]),
        (Grain.ELAPSED, datetime(2019, 12, 29, 9, 59, 59), [1]),
        (Grain.ELAPSED, datetime(2019, 12, 29, 10), [1, 2]),
    ],
)
def test_cooldown_boundary_depends_on_grain(spark, grain, second_at, kept):
    df = create_dataframe(
        spark, COLUMNS, [(1, "A", "X", START), (2, "A", "X", second_at)]
    )
    assert values(Cooldown(100, "at", "id", grain).filter(df, ["mobile"]), "id") == kept


def test_breaks_ties_by_lowest_id_per_key(spark):
    df = create_dataframe(
        spark,
        COLUMNS,
        [(2, "A", "X", START), (1, "A", "X", START), (3, "A", "Y", START)],
    )
    assert values(HUNDRED_DAY_COOLDOWN.filter(df, ["mobile", "card"]), "id") == [1, 3]


def test_cascade_and_independent_flags_keep_different_rows(spark):
    df = create_dataframe(
        spark,
        COLUMNS,
        make_rows_from_day_offsets(
            ("A", "X", 0), ("A", "Y", 50), ("B", "Y", 120), ("C", "Y", 160)
        ),
    )
    assert values(HUNDRED_DAY_COOLDOWN.cascade(df, BOTH_KEYS.values()), "id") == [1, 3]
    assert values(
        HUNDRED_DAY_COOLDOWN.flag(df, BOTH_KEYS).filter("mobile_kept AND card_kept"),
        "id",
    ) == [1, 4]


def test_row_with_null_second_key_still_starts_cooldown_on_first_key(spark):
    df = create_dataframe(
        spark,
        COLUMNS,
        make_rows_from_day_offsets(("A", None, 0), ("A", "X", 10), (None, "Y", 0)),
    )
    assert values(HUNDRED_DAY_COOLDOWN.cascade(df, BOTH_KEYS.values()), "id") == []
    assert index_by_key(
        HUNDRED_DAY_COOLDOWN.flag(df, BOTH_KEYS), "id", "mobile_kept", "card_kept"
    ) == {2: (False, True)}


@pytest.mark.parametrize("grain", Grain)
@pytest.mark.parametrize("days", [1, 3])
def test_matches_reference_on_skewed_keys(spark, grain, days):
    rows = generate_skewed_rows(days)
    cooldown = Cooldown(days, "at", "id", grain)
    df = create_dataframe(spark, COLUMNS, rows).repartition(5)
    assert collect_cooldown_flags(cooldown, df) == walk(rows, 1, days, grain)
    assert values(cooldown.cascade(df, BOTH_KEYS.values()), "id") == cascade(
        rows, days, grain
    )


@pytest.mark.parametrize("grain", Grain)
def test_period_only_filters_output(spark, grain):
    rows = generate_skewed_rows(7)
    cooldown = Cooldown(2, "at", "id", grain)
    df = create_dataframe(spark, COLUMNS, rows)
    period = Period(date(2019, 10, 1), date(2019, 10, 4))
    ids_in_period = {
        row[0] for row in rows if row[3] and period.start <= row[3].date() <= period.end
    }
    filtered_df = cooldown.cascade(df, BOTH_KEYS.values(), period)
    assert values(filtered_df, "id") == sorted(
        ids_in_period.intersection(cascade(rows, 2, grain))
    )
    expected_flags = {
        row_id: flags[0]
        for row_id, flags in walk(rows, 2, 2, grain).items()
        if row_id in ids_in_period
    }
    assert (
        index_by_key(cooldown.flag(df, {"card": ["card"]}, period), "id", "card_kept")
        == expected_flags
    )


offsets = st.builds(
    timedelta,
    days=st.integers(0, 6),
    hours=st.sampled_from([0, 1, 14]),
    seconds=st.integers(-2, 2),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(offsets, min_size=1, max_size=12), min_size=10, max_size=30),
    st.sampled_from(Grain),
)
def test_filter_matches_reference_and_is_idempotent(spark, timelines, grain):
    events = [
        (str(key), START + offset)
        for key, timeline in enumerate(timelines)
        for offset in timeline
    ]
    rows = [
        (row_id, key, key, timestamp) for row_id, (key, timestamp) in enumerate(events)
    ]
    cooldown = Cooldown(2, "at", "id", grain)
    filtered_df = cooldown.filter(create_dataframe(spark, COLUMNS, rows), ["mobile"])
    expected = sorted(
        row_id for row_id, flags in walk(rows, 1, 2, grain).items() if flags[0]
    )
    assert (
        values(filtered_df, "id")
        == values(cooldown.filter(filtered_df, ["mobile"]), "id")
        == expected
    )


def test_sweep_matches_cascade_for_each_cooldown_length(spark):
    rows = generate_skewed_rows(11)
    lengths = [1, 2, 5, 30]
    sweep_df = create_dataframe(spark, COLUMNS, rows).withColumn(
        "lengths", lit(lengths)
    )
    for key_cols in BOTH_KEYS.values():
        sweep_df = sweep_cooldowns(sweep_df, key_cols, "at", "id", "lengths")
    lengths_by_id = index_by_key(sweep_df, "id", "lengths")
    for days in lengths:
        assert sorted(
            row_id for row_id in lengths_by_id if days in lengths_by_id[row_id]
        ) == cascade(rows, days, Grain.CALENDAR)


def test_rejects_zero_day_cooldown():
    with pytest.raises(ValueError, match="at least one day"):
        Cooldown(0, "at", "id")
