"""Helpers for dates, file names and ``TIMESTAMP_NTZ`` values. All are independent of the session time zone."""

import re
from datetime import UTC, date, datetime

from feedledger.functions.fields import matches_pattern

# Hour of the day at which that day's file is due.
DUE_HOUR = 20

# Load timestamps are stored with a fixed offset from the clock time, with no daylight saving adjustment.
LOAD_TIME_OFFSET_HOURS = -3

QUOTE_DATE = "cast(dt_referencia AS date)"

_FILE_NAME_PATTERN = r"(?!0000)(\d{4})(\d\d)(\d\d)\.csv"


def as_day(day: date | str) -> date:
    """Convert a date, or a ``yyyyMMdd`` or ``yyyy-MM-dd`` string, to a date. Raises ValueError if invalid."""
    if isinstance(day, date):
        return date(day.year, day.month, day.day)
    if not re.fullmatch(r"\d{8}|\d{4}-\d\d-\d\d", day, re.ASCII):
        raise ValueError(f"{day!r} is not a day written as yyyyMMdd or yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise ValueError(f"{day!r} is not a real day: {error}") from None


def date_literal(day: date | str) -> str:
    """Format the date as a SQL literal."""
    return f"DATE '{as_day(day).isoformat()}'"


def timestamp_literal(now: datetime | None = None) -> str:
    """Format ``now`` (default: current UTC time) as a SQL literal, which is stable across task retries."""
    now = now or datetime.now(UTC)
    if now.tzinfo:
        now = now.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{now.isoformat(sep=' ')}'"


def load_time(timestamp: str, offset_hours: int = LOAD_TIME_OFFSET_HOURS) -> str:
    """Apply the offset to get the load timestamp stored on rows loaded at ``timestamp``."""
    return f"({timestamp} + INTERVAL {offset_hours:d} HOURS)"


def file_name(day: str) -> str:
    """Build the published file name for a date."""
    return f"concat(date_format({day}, 'yyyyMMdd'), '.csv')"


def parse_file_date(name: str) -> str:
    """Parse the date from a file name; null unless the name is exactly ``yyyyMMdd.csv`` with a valid date."""
    iso_date = f"regexp_replace({name}, r'{_FILE_NAME_PATTERN}', '$1-$2-$3')"
    return f"CASE WHEN {matches_pattern(name, _FILE_NAME_PATTERN)} THEN try_cast({iso_date} AS date) END"


def at_hour(day: str, hour: str | int) -> str:
    """Return the timestamp at the start of the given hour on the given date."""
    return f"(cast({day} AS timestamp_ntz) + make_dt_interval(0, {hour}))"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return at_hour(f"cast({timestamp} AS date)", f"hour({timestamp})")


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return f"cast(({end}) - ({start}) AS bigint)"
