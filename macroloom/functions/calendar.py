"""Calendar arithmetic that is independent of the session time zone.

Dates, timestamps and frequencies are passed as column names or SQL expressions. Frequency codes
are ``d`` (Monday to Friday), ``m``, ``q`` and ``a`` (month, quarter and year start).
Any other code, such as ``w``, has no calendar of expected dates.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}\z"

MONTHS_PER_PERIOD = {"m": 1, "q": 3, "a": 12}

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH_MONTH = "DATE '1970-01-01'"
_EPOCH_MONDAY = "DATE '1970-01-05'"


def parse_instant(text: str) -> Column:
    """Parse a timestamp with an hour offset, like ``2025-01-03 07:44:00-06``; null if invalid."""
    timestamp = f"try_cast({text} || ':00' AS TIMESTAMP_LTZ)"
    return expr(f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', {timestamp}, NULL)")


def lookup(
    key: str, mapping: Mapping[str, str | int], default: str | int = "NULL"
) -> Column:
    """Map a code to a number or SQL expression using a small static mapping."""
    return expr(_case_sql(key, mapping, default))


def month_number(day: str) -> Column:
    """Return the months since January 1970, so month offsets can be computed by subtraction."""
    return expr(_month_number_sql(day))


def month_number_of(day: date) -> int:
    """Return the ``month_number`` of a Python date."""
    return (day.year - 1970) * 12 + day.month - 1


def month_start(month_index: str) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return expr(f"add_months({_EPOCH_MONTH}, int({month_index}))")


def calendar_position(day: str, frequency: str) -> Column:
    """Return the index of the last expected date on or before ``day``; null without a calendar.

    Consecutive expected dates, such as a Friday and the next Monday, have consecutive indices.
    """
    days = f"datediff({day}, {_EPOCH_MONDAY})"
    positions = {
        "d": f"floor({days} / 7) * 5 + least(pmod({days}, 7), 4)",
        **{
            code: f"floor({_month_number_sql(day)} / {n})"
            for code, n in MONTHS_PER_PERIOD.items()
        },
    }
    return lookup(frequency, positions)


def calendar_date(position: str, frequency: str) -> Column:
    """Return the expected date at the given ``calendar_position``."""
    days = f"floor(({position}) / 5) * 7 + pmod({position}, 5)"
    months = f"({position}) * {_case_sql(frequency, MONTHS_PER_PERIOD)}"
    weekday = f"date_add({_EPOCH_MONDAY}, int({days}))"
    return lookup(
        frequency, {"d": weekday}, f"add_months({_EPOCH_MONTH}, int({months}))"
    )


def is_on_calendar(day: str, frequency: str) -> Column:
    """Return whether ``day`` is an expected date; null if the frequency has no calendar."""
    period_start_checks = {
        code: f"day({day}) = 1 AND (month({day}) - 1) % {n} = 0"
        for code, n in MONTHS_PER_PERIOD.items()
    }
    return lookup(frequency, {"d": f"weekday({day}) < 5", **period_start_checks})


def utc_midnight(day: date) -> Column:
    """Return the timestamp at which ``day`` begins in UTC."""
    return expr(f"TIMESTAMP_LTZ '{day.isoformat()} 00:00:00Z'")


def time_bucket(timestamp: str, seconds: int) -> Column:
    """Return the index of a timestamp's fixed-width time bucket, aligned to UTC midnight."""
    return expr(_time_bucket_sql(timestamp, seconds))


def time_bucket_start(timestamp: str, seconds: int) -> Column:
    """Return the start time of the ``time_bucket`` containing ``timestamp``."""
    return expr(
        f"timestamp_seconds({_time_bucket_sql(timestamp, seconds)} * {seconds})"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp."""
    return expr(f"date_from_unix_date(int({_time_bucket_sql(timestamp, DAY)}))")


def seconds_between(start: str, end: str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return expr(f"(unix_micros({end}) - unix_micros({start})) / 1000000")


def _month_number_sql(day: str) -> str:
    return f"((year({day}) - 1970) * 12 + month({day}) - 1)"


def _time_bucket_sql(timestamp: str, seconds: int) -> str:
    return f"floor(unix_seconds({timestamp}) / {seconds})"


def _case_sql(
    key: str, mapping: Mapping[str, str | int], default: str | int = "NULL"
) -> str:
    branches = " ".join(
        f"WHEN '{code}' THEN {value}" for code, value in mapping.items()
    )
    return f"CASE {key} {branches} ELSE {default} END"
