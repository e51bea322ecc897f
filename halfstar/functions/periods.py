"""Round Unix timestamps (seconds since 1970-01-01 UTC) to calendar periods.

Timestamps round to the *nearest* period start, and midpoints round up. All calculations use
arithmetic on seconds and dates, so results are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    trunc,
    unix_date,
    when,
)

HALF_DAY_SECONDS = 43_200
DAY_SECONDS = 86_400
WEEK_SECONDS = 7 * DAY_SECONDS

# 1970-01-01 was a Thursday, and weeks start on Sunday.
EPOCH_DAYS_AFTER_SUNDAY = 4

UNITS = ("day", "week", "month", "year")
MONTHS_PER_UNIT = {"month": 1, "year": 12}


def utc_date(seconds: Column) -> Column:
    """Return the UTC calendar date, without rounding."""
    return _date_from_epoch_days(floor(seconds / DAY_SECONDS))


def nearest_period(seconds: Column, unit: str) -> Column:
    """Round a Unix timestamp to the nearest start date of a day, week, month or year."""
    if unit == "day":
        return utc_date(seconds + HALF_DAY_SECONDS)
    if unit == "week":
        offset = EPOCH_DAYS_AFTER_SUNDAY * DAY_SECONDS + WEEK_SECONDS // 2
        return _date_from_epoch_days(
            floor((seconds + offset) / WEEK_SECONDS) * 7 - EPOCH_DAYS_AFTER_SUNDAY
        )
    if unit in MONTHS_PER_UNIT:
        start = trunc(utc_date(seconds), unit)
        end = add_months(start, MONTHS_PER_UNIT[unit])
        midpoint = (unix_date(start) + unix_date(end)).cast("long") * HALF_DAY_SECONDS
        return when(seconds >= midpoint, end).otherwise(start)
    raise ValueError(f"unit must be one of {UNITS}, not {unit!r}")


def with_periods(df: DataFrame, units: Sequence[str] = UNITS) -> DataFrame:
    """Add a column named after each unit, containing the period start nearest to `ts_epoch`."""
    return df.withColumns(
        {unit: nearest_period(col("ts_epoch"), unit) for unit in units}
    )


def with_day(df: DataFrame) -> DataFrame:
    """Add a `day` date column by rounding `ts_epoch` to the nearest midnight."""
    return with_periods(df, ["day"])


def half_day_start(seconds: Column) -> Column:
    """Round a Unix timestamp down to noon or midnight, in epoch seconds.

    Every period midpoint falls on noon or midnight, so all timestamps in a half day round to the
    same day, week, month and year.
    """
    return seconds - pmod(seconds, lit(HALF_DAY_SECONDS))


def epoch_seconds(zoneless: Column) -> Column:
    """Convert a TIMESTAMP_NTZ, interpreted as UTC, to epoch seconds with microsecond precision."""
    return (zoneless - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18, 6)"
    )


def _date_from_epoch_days(days: Column) -> Column:
    return date_from_unix_date(days.cast("int"))
