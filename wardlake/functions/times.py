"""Column expressions for timestamps, durations and calendar attributes.

All timestamps in the lake are stored as `timestamp_ntz` in UTC. No expression here depends on the session time zone.
"""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlake.functions.numbers import clip

MAX_AGE = 120

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"


def timestamp_literal(moment: datetime) -> Column:
    """Convert a naive UTC datetime to a `timestamp_ntz` literal. `lit` alone would assume the system time zone."""
    return F.lit(moment.isoformat(" ")).cast("timestamp_ntz")


def instant_to_utc(instant: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(datetime(1970, 1, 1))
    )


def parse_time(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date, with optional time, fractional seconds and `Z` or offset, as a UTC timestamp.

    Values are parsed independently, so a column may mix formats. Other strings and invalid dates return null
    unless they match one of `other_formats` (Spark datetime patterns). The format is validated first because a
    plain cast also accepts partial dates such as `2026` and silently discards offsets.
    """
    parsed = F.when(
        text.rlike(rf"\A *{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)? *\z"),
        text.try_cast("timestamp_ntz"),
    ).when(
        text.rlike(rf"\A *{_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN} *\z"),
        instant_to_utc(text.try_cast("timestamp")),
    )
    for pattern in other_formats:
        instant = F.try_to_timestamp(
            F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
        )
        parsed = F.coalesce(parsed, instant_to_utc(instant))
    return parsed


def has_timezone(text: Column) -> Column:
    """Return whether a timestamp string ends in `Z` or a UTC offset."""
    return text.rlike(rf"(?:Z|{_UTC_OFFSET_PATTERN}) *\z")


def decimal_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal, so they can be summed without floating-point error."""
    return (end - start).cast("decimal(18,6)")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from `start` to `end`."""
    return decimal_seconds_between(start, end).cast("double")


def hours_between(start: Column, end: Column, missing: float | None = None) -> Column:
    """Return the signed fractional hours from `start` to `end`, or `missing` if either is null."""
    hours = seconds_between(start, end) / 3600
    return hours if missing is None else F.coalesce(hours, F.lit(float(missing)))


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return an interval's duration in hours, or null if it is open-ended or `end` precedes `start`."""
    return F.when(end >= start, hours_between(start, end))


def days_until(start: Column, end: Column) -> Column:
    """Return the days from `start` to `end`, floored, so one hour earlier is -1. Dates are treated as midnight."""
    return F.floor(
        seconds_between(start.cast("timestamp_ntz"), end.cast("timestamp_ntz")) / 86_400
    ).cast("int")


def age_years(birth: Column, now: Column) -> Column:
    """Compute age as whole days since birth divided by 365.25, truncated and clipped to `[0, MAX_AGE]`."""
    return clip((days_until(birth, now) / 365.25).cast("int"), 0, MAX_AGE)


def to_ordinal_micros(moment: Column) -> Column:
    """Return microseconds since year 0 as a non-negative integer for bucketing, negation and bitwise operations."""
    return (
        decimal_seconds_between(F.lit("0000-01-01").cast("timestamp_ntz"), moment)
        * 1_000_000
    ).cast("bigint")


def time_bucket(moment: Column, duration: timedelta) -> Column:
    """Return the index of the tumbling window of the given duration that contains a timestamp."""
    return F.call_function(
        "div", to_ordinal_micros(moment), F.lit(duration // timedelta(microseconds=1))
    )


def interval_literal(duration: timedelta) -> Column:
    """Convert a timedelta to a Spark interval literal."""
    return F.expr(f"INTERVAL '{duration.total_seconds():f}' SECOND")


def date_of(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return moment.cast("date")


def at_time_of_day(day: Column, time_of_day: time) -> Column:
    """Combine a date and a time of day into a timestamp."""
    return day.cast("timestamp_ntz") + interval_literal(
        datetime.combine(date.min, time_of_day) - datetime.min
    )


def date_key(day: Column) -> Column:
    """Return the integer `yyyyMMdd` key that joins fact tables to the date dimension."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def week_start(moment: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return F.trunc(date_of(moment), "week")


def month_start(moment: Column) -> Column:
    """Return the first day of a timestamp's month."""
    return F.trunc(date_of(moment), "month")


def is_weekend(day: Column) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def calendar_parts(day: Column) -> dict[str, Column]:
    """Return a date's calendar attributes, keyed by column name. Weekday numbers start at 0 for Monday."""
    return {
        "year": F.year(day),
        "quarter": F.quarter(day),
        "month": F.month(day),
        "month_name": F.date_format(day, "MMMM"),
        "day": F.dayofmonth(day),
        "day_of_week": F.date_format(day, "EEEE"),
        "day_of_week_num": F.weekday(day),
        "is_weekend": is_weekend(day),
    }


def financial_year(day: Column, first_month: int = 4) -> Column:
    """Return the calendar year in which a date's financial year starts."""
    return F.year(F.add_months(day, 1 - first_month))


def financial_quarter(day: Column, first_month: int = 7) -> Column:
    """Return the financial quarter. Existing reports start Q1 in July, although the financial year starts in April."""
    return F.quarter(F.add_months(day, 1 - first_month))


def explode_date_range(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day from `start_date` to `end_date` inclusive, or no rows if the range is reversed."""
    start_date = F.lit(start_date)
    end_date = F.lit(end_date)
    return F.explode(F.when(start_date <= end_date, F.sequence(start_date, end_date)))
