"""Calendar arithmetic on timestamps and months, independent of the session time zone.

Arrival timestamps are instants; their UTC day and week are computed from
epoch microseconds so that results do not depend on spark.sql.session.timeZone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.functions._cols import as_col

MICROS_PER_DAY = 86_400_000_000


def floor_div(a, b: int) -> Column:
    """Integer division rounding toward negative infinity, in exact integer arithmetic."""
    a = as_col(a)
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def unix_day(ts) -> Column:
    """Days since 1970-01-01 of the UTC calendar day of an instant."""
    return floor_div(F.unix_micros(as_col(ts)), MICROS_PER_DAY)


def received_day(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(unix_day(ts))


def received_week(ts) -> Column:
    """The Monday (UTC) starting the week of an instant."""
    d = unix_day(ts)
    # 1970-01-01 was a Thursday, so (d + 3) mod 7 is the number of days since Monday.
    return F.date_from_unix_date(d - F.pmod(d + F.lit(3), F.lit(7)))


def days_after_month(ts, month) -> Column:
    """Whole days (rounded down) from 00:00 UTC of the day after the month to the instant."""
    month_after = F.unix_date(F.add_months(as_col(month), 1)).cast("long") * F.lit(MICROS_PER_DAY)
    return floor_div(F.unix_micros(as_col(ts)) - month_after, MICROS_PER_DAY).cast("int")


def month_label(month) -> Column:
    """'Mar-2021' style label of a month date."""
    return F.date_format(as_col(month), "MMM-yyyy")


def month_key(month) -> Column:
    """'m2021_03' style column key of a month date."""
    return F.date_format(as_col(month), "'m'yyyy_MM")
