"""Date and wall-clock time expressions that are independent of the session time zone and locale.

Spark's `date_format`, `date_trunc` and `unix_micros` convert through the session time zone, which shifts
hours and days that do not exist in that zone, such as DST gaps. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardmart.rules import CALENDAR_START, SNAPSHOT_DATE

MICROS_PER_MINUTE = 60_000_000


def year_month(column: str) -> Column:
    """Format a date as a year-month string, such as '2010-01'."""
    return F.expr(f"substring_index(string({column}), '-', 2)")


def is_in_calendar(
    column: str, date_range: tuple[date, date] = (CALENDAR_START, SNAPSHOT_DATE)
) -> Column:
    """Check whether a date is within the inclusive `date_range`, which defaults to the extract's calendar."""
    return F.expr(f"{column} BETWEEN DATE '{date_range[0]}' AND DATE '{date_range[1]}'")


def hour_start(column: str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour."""
    return F.expr(
        f"CAST(date({column}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def timestamp_to_micros(column: str) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since 0001-01-01, so the result is never negative."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '0001-01-01 00:00:00') div INTERVAL '0.000001' SECOND"
    )
