"""Key surgery: composite-key splitting, prefix and separator removal, join keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col


def extract_category_id(c: ColumnOrName) -> Column:
    """Characters 1-5 of a composite product key, with '-' turned into '_'."""
    return F.translate(F.substring(as_col(c), 1, 5), "-", "_")


def extract_product_number(c: ColumnOrName) -> Column:
    """Character 7 onward of a composite product key; empty when the key is shorter."""
    return F.substr(as_col(c), F.lit(7))


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` in any letter case."""
    col = as_col(c)
    return F.when(
        F.upper(F.substring(col, 1, len(prefix))) == F.lit(prefix.upper()),
        F.substr(col, F.lit(len(prefix) + 1)),
    ).otherwise(col)


def remove_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep`` (literal, not a pattern)."""
    return F.replace(as_col(c), F.lit(sep), F.lit(""))


def match_key(c: ColumnOrName) -> Column:
    """Normalised string join key: trailing spaces removed, case ignored."""
    return F.upper(F.rtrim(as_col(c)))


def source_precedence(primary: ColumnOrName, fallback: ColumnOrName, missing: str = "Unknown") -> Column:
    """Primary value unless it is ``missing`` or NULL, then the fallback, then ``missing``."""
    return F.coalesce(F.nullif(as_col(primary), F.lit(missing)), as_col(fallback), F.lit(missing))
