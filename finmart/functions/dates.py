"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    lit,
    make_date,
    month,
    regexp_replace,
    regexp_substr,
    timestamp_add,
    trunc,
    unix_micros,
    when,
    year,
)

from finmart.functions.text import trim_text
from finmart.model import TIME

# Years outside this range are placeholders or typos. The range also limits every table with
# one row per month to 7,008 rows, which makes such tables safe to broadcast.
FIRST_YEAR, LAST_YEAR = 1678, 2261
_YEAR_PATTERN = r"(?:167[89]|16[89]\d|1[7-9]\d\d|2[01]\d\d|22[0-5]\d|226[01])"

_ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)?"
_SLASH_DATE_PATTERN = rf"\d\d?/\d\d?/{_YEAR_PATTERN}"
_SLASH_DATE_PARTS_PATTERN = r"^(\d+)/(\d+)/(\d+)"
_FIRST_PART_NOT_MONTH_PATTERN = r"^(1[3-9]|[2-9]\d)/(\d+)/(\d+)"
_SECOND_PART_MONTH_PATTERN = r"^(\d+)/(0?[1-9]|1[0-2])/(\d+)"

_SECONDS_PER_DAY = 86_400
# Spreadsheet serial dates for the start of year 1 and the end of year 9999.
_SERIAL_RANGE = (-693_593, 2_958_466)


def parse_timestamp(text: Column, day_first: Column | bool = False) -> Column:
    """Parse as ``yyyy-MM-dd[ HH:mm:ss]``, then ``M/d/yyyy``, then ``d/M/yyyy``; null if all fail.

    ``day_first`` swaps the precedence of the two slash formats. Each value is parsed independently,
    without inferring a format from other rows. Slash dates are rewritten to ISO order, so a value
    is parsed once instead of once per candidate format.
    """
    matched = regexp_substr(
        trim_text(text), lit(rf"^(?:{_ISO_DATE_PATTERN}|{_SLASH_DATE_PATTERN})\z")
    )
    day_first_pattern = when(lit(day_first), _SECOND_PART_MONTH_PATTERN).otherwise(
        _FIRST_PART_NOT_MONTH_PATTERN
    )
    reordered = regexp_replace(matched, day_first_pattern, "$3-$2-$1")
    reordered = regexp_replace(reordered, _SLASH_DATE_PARTS_PATTERN, "$3-$1-$2")
    return (
        when(text.rlike(rf"^{_ISO_DATE_PATTERN}\z"), text)
        .otherwise(reordered)
        .try_cast(TIME)
    )


def serial_to_timestamp(serial: Column, date1904: Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp, rounded to the nearest second."""
    # The 1900 date system counts the nonexistent 29 February 1900 as day 60.
    epoch = (
        when(date1904, timestamp_ntz_literal(datetime(1904, 1, 1)))
        .when(
            (serial > 0) & (serial < 60), timestamp_ntz_literal(datetime(1899, 12, 31))
        )
        .otherwise(timestamp_ntz_literal(datetime(1899, 12, 30)))
    )
    seconds = F.round(serial * _SECONDS_PER_DAY).cast("long")
    return when(serial.between(*_SERIAL_RANGE), timestamp_add("SECOND", seconds, epoch))


def timestamp_ntz_literal(value: date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal for a datetime, or for midnight on a date."""
    return lit(value.isoformat()).cast(TIME)


def date_key(day: Column) -> Column:
    """Return the date dimension key: ``yyyymmdd`` as an integer."""
    return year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def period_key(day: Column) -> Column:
    """Return the partition key: ``yyyymm`` as an integer, or 0 for a null date."""
    return coalesce(year(day) * 100 + month(day), lit(0))


def month_from_period(period: Column) -> Column:
    """Return the first day of the month for a :func:`period_key`; null for 0 (undated rows)."""
    return when(period > 0, date_from_key(period * 100 + 1))


def month_of(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: Column | str) -> Column:
    """Return the months since year 0, for window frames that must account for missing months."""
    return year(day) * 12 + month(day) - 1


def date_to_month_index(day: date) -> int:
    """Return the :func:`month_index` of a Python date, such as a job parameter."""
    return day.year * 12 + day.month - 1


def month_from_index(index: Column) -> Column:
    """Return the first day of the month for a :func:`month_index`."""
    return make_date((index / 12).cast("int"), index % 12 + 1, lit(1))


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    return timestamp_add("MICROSECOND", unix_micros(timestamp), epoch)
