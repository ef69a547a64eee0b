"""Wall-clock time arithmetic.

Warehouse timestamps have no time zone. These helpers avoid ``date_trunc``, ``to_timestamp`` and
``timestamp_diff``, which convert to zoned timestamps, so results are independent of the session time zone.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    lit,
    next_day,
    substring,
    trunc,
    unix_date,
    when,
)

from fairtally.config import Period

SECONDS_PER_DAY = 86_400

# An epoch in year 1 keeps every offset positive, so truncation always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def parse_time(text: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss``, ignoring fractional seconds. Return null for invalid input."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), substring(text, 1, 19).try_cast("timestamp_ntz")
    )


def second_number(time: Column) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01."""
    return (time - expr(_ORIGIN)).cast("long")


def day_number(time: Column) -> Column:
    """Convert a timestamp or date to days since the Unix epoch."""
    return unix_date(time.cast("date"))


def from_second_number(seconds: Column) -> Column:
    """Convert a ``second_number`` value back to a timestamp."""
    return expr(_ORIGIN) + seconds.cast("interval second")


def whole_seconds(time: Column) -> Column:
    """Truncate a timestamp to whole seconds."""
    return from_second_number(second_number(time))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("long")


def week_end(time: Column) -> Column:
    """Return the week-ending Sunday for a timestamp or date."""
    return next_day(date_sub(time.cast("date"), 1), "Sunday")


def month_start(time: Column) -> Column:
    """Return the first day of the month for a timestamp or date."""
    return trunc(time.cast("date"), "month")


def on_or_before_end(time: Column, period: Period) -> Column:
    """Check whether a timestamp or date falls on or before the last day of ``period``."""
    return lit(True) if period.end is None else time < period.end + timedelta(days=1)


def during(time: Column, period: Period) -> Column:
    """Check whether a timestamp or date falls in ``period``. Plain comparisons allow predicate pushdown."""
    return (time >= period.start) & on_or_before_end(time, period)


def text_on_or_before_end(text: Column, period: Period) -> Column:
    """String version of ``on_or_before_end``. Valid timestamps sort lexicographically, so no parsing is needed."""
    return (
        lit(True) if period.end is None else text < str(period.end + timedelta(days=1))
    )


def text_during(text: Column, period: Period) -> Column:
    """String version of ``during``."""
    return (text >= str(period.start)) & text_on_or_before_end(text, period)
