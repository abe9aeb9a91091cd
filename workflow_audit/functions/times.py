"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:Z|[+-][0-9]{2}:[0-9]{2})"
)
SECONDS_PER_DAY = 86_400


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date. Returns null for invalid dates and other formats."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a YYYY-MM-DDThh:mm:ss timestamp with Z or an offset. Returns null for invalid values and other formats."""
    return F.when(text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"), text.try_cast("timestamp"))


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_week(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's week in UTC."""
    day = utc_day(timestamp)
    return F.date_sub(day, F.weekday(day))
