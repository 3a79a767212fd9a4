"""Date windows and calendar keys."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from visitlake.functions.codes import col


def in_window(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """A date inside [start, end]; pushed into the parquet scan as two bounds."""
    return col(c).between(F.lit(start), F.lit(end))


def day_in_window(c: str | Column, start: dt.date, end: dt.date) -> Column:
    """The day of a timestamp inside [start, end], written as the half-open range
    [start 00:00, end + 1 day 00:00) so it pushes down to the scan; 23:59:59 on
    the last day counts, midnight after it does not."""
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    x = col(c)
    return (x >= F.lit(lo).cast("timestamp_ntz")) & (x < F.lit(hi).cast("timestamp_ntz"))


def month_key(c: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(col(c), "yyyy-MM")


def timestamp_text(ts: dt.datetime) -> Column:
    """A fixed run time as 'yyyy-MM-dd HH:mm:ss'."""
    return F.lit(ts.strftime("%Y-%m-%d %H:%M:%S"))
