"""Parsing, comparison and formatting of timezone-naive timestamps."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import date_format, expr

from cartlake.functions.text import unconditional_trim_sql, text_sql

SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?: \d\d:\d\d:\d\d)?+\z"
_FIRST_MONDAY = "DATE '0001-01-01'"


def parse_timestamp_sql(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` after trimming; other formats and invalid dates become null.

    The regex is checked first because a cast alone would also accept values such as ``2018`` or a UTC offset.
    """
    candidates = (text, unconditional_trim_sql(text))
    when_clauses = " ".join(
        f"WHEN {candidate} RLIKE r'{_TIMESTAMP_PATTERN}' THEN {candidate}"
        for candidate in candidates
    )
    return f"try_cast(CASE {when_clauses} END AS timestamp_ntz)"


def parse_timestamp_with_format_sql(text: str, pattern: str) -> str:
    """Trim and parse a string using a Spark datetime pattern with no time zone, such as ``dd/MM/yyyy``.

    Invalid values become null. Only the timezone-aware parser has a non-throwing variant, so the input is parsed as UTC.
    """
    utc_timestamp = f"try_to_timestamp({unconditional_trim_sql(text)} || ' Z', {text_sql(f'{pattern} X')})"
    return _to_utc_ntz_sql(utc_timestamp)


def _to_utc_ntz_sql(instant: str) -> str:
    return (
        f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({instant}) * INTERVAL 1 MICROSECOND"
    )


def is_after(later: str, earlier: str) -> Column:
    """Check whether ``later`` is strictly after ``earlier``; false if either is null."""
    return expr(f"coalesce({later} > {earlier}, false)")


def elapsed_seconds_sql(start: str, end: str) -> str:
    """Compute whole seconds from ``start`` to ``end``. Unlike ``timestampdiff``, subtraction is unaffected by DST."""
    return f"bigint({end} - {start})"


def elapsed_days(start: str, end: str) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounded down: 23:00 to 01:00 the next day is 0, the reverse -1."""
    return expr(f"floor({elapsed_seconds_sql(start, end)} / {SECONDS_PER_DAY})")


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. ``date_trunc`` would convert it to the session time zone."""
    return expr(
        f"{timestamp_col} - make_dt_interval(0, 0, minute({timestamp_col}), second({timestamp_col}))"
    )


def year_month(timestamp_col: str) -> Column:
    """Format a timestamp as ``yyyy-MM``. Casting a date to string is much faster than ``date_format``."""
    return expr(f"substring(string(date({timestamp_col})), 1, 7)")


def weekday_name(date_col: str) -> Column:
    """Return the full English weekday name."""
    return date_format(date_col, "EEEE")


def count_weekdays_through(date_col: str) -> Column:
    """Count weekdays (Monday to Friday) from 0001-01-01 through ``date_col``, inclusive."""
    total_days = f"(datediff(date({date_col}), {_FIRST_MONDAY}) + 1)"
    return expr(f"{total_days} DIV 7 * 5 + least({total_days} % 7, 5)")


def format_run_timestamp(run_time: datetime) -> str:
    """Format a run time as a sortable UTC string, ``yyyyMMdd_HHmmss``. Naive datetimes are treated as UTC."""
    if run_time.tzinfo:
        run_time = run_time.astimezone(timezone.utc)
    return run_time.strftime("%Y%m%d_%H%M%S")


def format_run_timestamp_column(timestamp_col: str) -> Column:
    """Format a column like ``format_run_timestamp``. ``date_format`` would shift values in the session's DST gap."""
    return expr(f"translate(substring(string({timestamp_col}), 1, 19), ' -:', '_')")


def current_run_timestamp() -> Column:
    """Return the start time of the current query or micro-batch, formatted as a run timestamp."""
    return format_run_timestamp_column(_to_utc_ntz_sql("current_timestamp()"))
