"""Generic data-quality helpers.  A check returns the offending rows; empty means pass.

A predicate that evaluates to NULL is not a violation unless NULL is tested
explicitly, exactly as a SQL ``WHERE`` clause behaves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import has_leading_space


def repeated_keys(df: DataFrame, key: str, count_name: str, include_null: bool = True) -> DataFrame:
    """Keys held by more than one row (and the NULL key group when ``include_null``), with counts.

    The count is partially aggregated before the shuffle, so hot keys are cheap.
    """
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    offending = F.col(count_name) > 1
    if include_null:
        offending = offending | F.col(key).isNull()
    else:
        counted = counted.where(F.col(key).isNotNull())
    return counted.where(offending)


def leading_space_rows(df: DataFrame, columns: Sequence[str], output: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` starts with a space (NULL values never report)."""
    cond = None
    for c in columns:
        hit = F.coalesce(has_leading_space(c), F.lit(False))
        cond = hit if cond is None else cond | hit
    return df.where(cond).select(*output)


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``, compared exactly (NULL equals NULL)."""
    return df.select(*columns).distinct()


def rows_where(df: DataFrame, condition: Column, output: Sequence[str] | None = None) -> DataFrame:
    """Rows that satisfy ``condition``; NULL conditions do not report."""
    out = df.where(condition)
    return out.select(*output) if output else out
