"""Time parsing and calendar bucketing. Jobs run with the session zone set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of stored Google review times.
REVIEW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_time(c: Column | str) -> Column:
    """Parse an exact 'yyyy-MM-dd HH:mm:ss' text; anything else gives NULL."""
    return F.try_to_timestamp(_col(c), F.lit(REVIEW_TIME_FORMAT))


def format_review_time(c: Column | str) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' (fraction dropped); NULL stays NULL."""
    return F.date_format(_col(c), REVIEW_TIME_FORMAT)


def utc_day(c: Column | str) -> Column:
    return F.to_date(_col(c))


def week_start(c: Column | str) -> Column:
    """Monday of the week holding the time, as a date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def month_start(c: Column | str) -> Column:
    return F.to_date(F.date_trunc("month", _col(c)))
