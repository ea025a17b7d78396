"""Date conversions used by the cleansing layer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col


def int_to_date(c: ColumnOrName) -> Column:
    """Read an integer ``yyyyMMdd`` as a date.

    0, NULL, negative values, anything that is not exactly eight digits and
    impossible days (a 30 February) all give NULL.
    """
    col = as_col(c)
    # Split the digits arithmetically; the constructor returns NULL for a day
    # that does not exist.  Same result as parsing the text, without a
    # per-row formatter.
    year = (col / 10000).cast("int")
    month = (col / 100).cast("int") % 100
    day = col % 100
    zero = F.lit(0)
    built = F.try_make_timestamp_ntz(years=year, months=month, days=day, hours=zero, mins=zero, secs=zero)
    return F.when(col.between(10000000, 99999999), built.cast("date"))


def timestamp_to_date(c: ColumnOrName) -> Column:
    """Drop the time of day."""
    return as_col(c).cast("date")


def null_future_date(c: ColumnOrName, as_of: dt.date) -> Column:
    """Keep dates on or before ``as_of``; later dates become NULL."""
    col = as_col(c)
    return F.when(col <= F.lit(as_of), col)


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(as_col(c), "month")
