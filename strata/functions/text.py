"""Text helpers with the warehouse's notion of a space.

Only U+0020 counts as a space: tabs, carriage returns and no-break spaces are
data and are kept.  Spark's ``trim``/``rtrim`` already behave that way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces."""
    return F.trim(as_col(c))


def has_leading_space(c: ColumnOrName) -> Column:
    """True when the value starts with a space.

    The warehouse's space checks compare a value with its trimmed form under a
    comparison that ignores trailing spaces, so only a *leading* space is ever
    visible to them.  NULL yields NULL, which a filter treats as false.
    """
    return as_col(c).startswith(" ")


def text_length(c: ColumnOrName) -> Column:
    """Length in code points after removing trailing spaces (the stored-length rule)."""
    return F.char_length(F.rtrim(as_col(c)))
