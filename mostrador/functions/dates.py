"""Date and time expressions. Shop timestamps are timezone-naive, so results do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def moment(value: date) -> Column:
    """Return a ``timestamp_ntz`` literal. A plain date is interpreted as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days_before(value: date, days: int) -> Column:
    """Return the cutoff timestamp ``days`` before ``value``: midnight for a date, the same time for a datetime."""
    return moment(value - timedelta(days=days))


def full_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods (not calendar days) from ``start`` to ``end``, truncating toward zero."""
    return F.timestamp_diff("DAY", start, end).cast("int")


def month_start(timestamp_col: str) -> Column:
    return F.trunc(F.col(timestamp_col).cast("date"), "month")
