"""Date, time-of-day and interval expressions. All are independent of the session time zone."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def interval_to_units(interval: Column, unit: timedelta) -> Column:
    """Convert a timestamp difference to a fractional number of ``unit``, with microsecond precision."""
    return interval.cast("decimal(18, 6)").cast("double") / unit.total_seconds()


def interval_sql(duration: timedelta) -> str:
    """Format ``duration`` as a SQL interval literal for exact comparison with a timestamp difference."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def parse_day_first(text: Column) -> Column:
    """Parse a ``dd.MM.yyyy`` date, ignoring leading and trailing spaces. Invalid dates become null."""
    pattern = r"\A *([0-9]{2})\.([0-9]{2})\.(?!0000)([0-9]{4}) *\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


def cyclical_hour_features(timestamp: Column) -> dict[str, Column]:
    """Encode the hour cyclically as ``hour_sin`` and ``hour_cos``, so 23:00 is adjacent to midnight."""
    angle = F.hour(timestamp) * (2 * math.pi / 24)
    return {"hour_sin": F.round(F.sin(angle), 9), "hour_cos": F.round(F.cos(angle), 9)}


def calendar_month(date: Column) -> dict[str, Column]:
    """Extract ``year_no`` and ``month_no`` from a date."""
    return {"year_no": F.year(date), "month_no": F.month(date)}


def month_end_after(date: Column | str, months: Column | str) -> Column:
    """Add ``months`` to ``date`` and return the last day of the resulting month."""
    return F.last_day(F.add_months(date, months))
