"""Calendar dates derived from trip and flight rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def pickup_date(column: str = "tpep_pickup_datetime") -> Column:
    """Calendar date of a wall-clock pickup time (no time-zone shift for
    ``timestamp_ntz`` input)."""
    return F.to_date(F.col(column))


def flight_date(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """The flight date, or NULL when a part is NULL or they name no date of the years 1 to 9999."""
    ts = F.try_make_timestamp_ntz(
        F.col(year), F.col(month), F.col(day), F.lit(0), F.lit(0), F.lit(0)
    )
    return F.when(F.col(year).between(1, 9999), ts.cast("date"))


def hour_start(column: str) -> Column:
    """The start of the clock hour of a wall-clock time, without any time-zone shift."""
    return F.to_date(F.col(column)).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(F.col(column)))


def within_days(column: str, first: dt.date | None, last: dt.date | None, timestamp_type: str = "timestamp_ntz") -> Column:
    """Rows whose timestamp ``column`` falls on a day from ``first`` to
    ``last``, written as a time range so the Parquet scan can skip row groups
    by their statistics. No row when there are no days."""
    if first is None or last is None:
        return F.lit(False)
    start, end = first.isoformat(), (last + dt.timedelta(days=1)).isoformat()
    return (F.col(column) >= F.lit(start).cast(timestamp_type)) & (F.col(column) < F.lit(end).cast(timestamp_type))
