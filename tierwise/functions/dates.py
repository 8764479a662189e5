"""Date arithmetic on UTC ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    lit,
    timestamp_add,
    trunc,
    unix_micros,
    when,
)

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
# '2024-05-31 14:05:00', or '2024-05-31T14:05:00' followed by 'Z' or an offset like '-06:00'.
_TIMESTAMP_PATTERN = rf"\A(?!0000)\d{{4}}-\d\d-\d\d(?: {_HOUR_MINUTE_PATTERN}:[0-5]\d|T{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:Z|[+-]{_HOUR_MINUTE_PATTERN}))\z"


def days_before(day: date, days: int) -> date:
    """Subtract ``days`` from ``day``, clamping the result to ``date.min``."""
    return date.fromordinal(max(1, day.toordinal() - days))


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing ``day``, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def year_before(day: date) -> date:
    """Return the same date one year earlier, mapping February 29 to February 28."""
    return min(
        month_start(day, -12) + timedelta(day.day - 1),
        month_start(day, -11) - timedelta(1),
    )


def truncate_to_date(timestamp_col: str) -> Column:
    """Truncate a timestamp column to its date."""
    return col(timestamp_col).cast("date")


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(truncate_to_date(timestamp_col), "month")


def start_of_day(day: date | Column) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def is_on_or_before(timestamp_col: str, end_date: date | Column) -> Column:
    """Check whether the timestamp falls on or before ``end_date``, including that entire day."""
    return col(timestamp_col) < start_of_day(date_add(lit(end_date), 1))


def is_in_date_range(
    timestamp_col: str, start_date: date | Column, end_date: date | Column
) -> Column:
    """Check whether the timestamp falls between ``start_date`` and ``end_date``, inclusive.

    The column is compared without a cast, so constant bounds are pushed down to the file scan.
    """
    return (col(timestamp_col) >= start_of_day(start_date)) & is_on_or_before(
        timestamp_col, end_date
    )


def is_past_midnight(timestamp_col: str) -> Column:
    """Check whether the timestamp's time of day is later than 00:00:00."""
    return col(timestamp_col) > start_of_day(truncate_to_date(timestamp_col))


def elapsed_days(timestamp_col: str, day: date | Column) -> Column:
    """Return the number of days from the timestamp to the start of ``day``, rounded down.

    10:00 on that day gives -1, 10:00 the day before gives 0 and 00:00 the day before gives 1.
    """
    return datediff(lit(day), truncate_to_date(timestamp_col)) - is_past_midnight(
        timestamp_col
    ).cast("long")


def parse_utc(text: Column) -> Column:
    """Parse a timestamp string with no zone, a 'Z' suffix or an offset to a UTC ``timestamp_ntz``.

    Returns null for any other format and for invalid dates.
    """
    local_time = text.substr(1, 19).try_cast("timestamp_ntz")
    zone = text.substr(20, 6)
    offset = zone.try_cast("interval hour to minute")
    utc = when(zone.isin("", "Z"), local_time).otherwise(local_time - offset)
    return when(text.rlike(_TIMESTAMP_PATTERN), utc)


def instant_to_utc(instant: Column) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``, correct even in an ambiguous DST hour."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), start_of_day(date(1970, 1, 1))
    )
