"""Convert epoch milliseconds to UTC timestamps, dates and calendar parts.

All expressions use integer arithmetic or TIMESTAMP_NTZ, so results are independent of the session time zone.
Values outside the years 1 to 9999, such as timestamps logged in nanoseconds, are treated as null.
"""

from collections.abc import Iterator, Set
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    dayofmonth,
    dayofweek,
    expr,
    hour,
    lit,
    month,
    pmod,
    timestamp_add,
    trunc,
    weekofyear,
    when,
    year,
)

SECOND_MS = 1_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000
# Inclusive bounds of the years 1 to 9999, in epoch milliseconds.
FIRST_MS = -62_135_596_800_000
LAST_MS = 253_402_300_799_999


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_valid_epoch_millis(millis: Column | str = "ts") -> Column:
    """Return true for values in the years 1 to 9999, false for out-of-range values, and null for null."""
    return _to_column(millis).between(FIRST_MS, LAST_MS)


def _valid_millis_or_null(millis: Column | str) -> Column:
    return when(is_valid_epoch_millis(millis), _to_column(millis))


def truncated_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, truncating toward zero."""
    return call_function("div", _to_column(value), lit(divisor))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity so that times before 1970 fall in the correct period."""
    return truncated_div(_to_column(value) - pmod(value, lit(divisor)), divisor)


def _add_to_epoch(unit: str, amount: Column | str) -> Column:
    return timestamp_add(unit, amount, expr("timestamp_ntz'1970-01-01 00:00:00'"))


def second_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp truncated to seconds, the grain of the star schema."""
    return _add_to_epoch(
        "SECOND", truncated_div(_valid_millis_or_null(millis), SECOND_MS)
    )


def exact_timestamp(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp with millisecond precision."""
    return _add_to_epoch("MILLISECOND", _valid_millis_or_null(millis))


def epoch_hour(millis: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return floor_div(_valid_millis_or_null(millis), HOUR_MS)


def hour_timestamp(epoch_hours: Column | str) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return _add_to_epoch("HOUR", epoch_hours)


def utc_date(millis: Column | str) -> Column:
    return date_from_unix_date(
        floor_div(_valid_millis_or_null(millis), DAY_MS).cast("int")
    )


def midnight_millis(day: date) -> int:
    """Return the epoch milliseconds at the start of a UTC day."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def date_in_days(column: str, epoch_days: Set[int]) -> Column:
    """Build a filter that matches a date column against a set of days since the Unix epoch.

    Each run of consecutive days gets its own range predicate. Parquet pushdown would collapse a long IN list into
    a single min/max range, which one outlier date could extend across the entire history.
    """
    range_predicates = (
        f"`{column}` >= date_from_unix_date({first_day}) AND `{column}` <= date_from_unix_date({last_day})"
        for first_day, last_day in _consecutive_day_ranges(epoch_days)
    )
    return expr(" OR ".join(range_predicates) or "false")


def millis_in_padded_days(column: str, epoch_days: Set[int]) -> Column:
    """Build a filter like `date_in_days` for a column of epoch milliseconds.

    Each range also includes the preceding second, because truncation toward zero can move those values into the day.
    """
    range_predicates = (
        f"`{column}` > {first_day * DAY_MS - SECOND_MS} AND `{column}` < {(last_day + 1) * DAY_MS}"
        for first_day, last_day in _consecutive_day_ranges(epoch_days)
    )
    return expr(" OR ".join(range_predicates) or "false")


def _consecutive_day_ranges(epoch_days: Set[int]) -> Iterator[tuple[int, int]]:
    range_starts = sorted(day for day in epoch_days if day - 1 not in epoch_days)
    return zip(
        range_starts,
        sorted(day for day in epoch_days if day + 1 not in epoch_days),
        strict=True,
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday of the date's week."""
    return trunc(day, "week")


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(timestamp) - 1


def calendar_parts(timestamp: Column | str) -> dict[str, Column]:
    """Return the time dimension attributes. `week` is the ISO week, but `year` is the calendar year."""
    return {
        "hour": hour(timestamp),
        "day": dayofmonth(timestamp),
        "week": weekofyear(timestamp),
        "month": month(timestamp),
        "year": year(timestamp),
        "weekday": weekday(timestamp),
    }
