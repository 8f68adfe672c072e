"""UTC calendar fields of timestamps, whatever the session time zone.

Days, weeks and months are taken from the instant (``unix_micros``), so a job
gives the same buckets on a cluster whose ``spark.sql.session.timeZone`` is
not UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_week(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp."""
    return F.trunc(utc_date(ts), "week")


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
