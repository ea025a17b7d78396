"""Left, semi and anti joins that keep every row and survive frequent keys.

A side is broadcast only after counting it against a row limit.  Beyond the
limit there is one shuffle join: adaptive execution splits the partitions of
frequent keys, and rows with a NULL key, which match nothing, are spread by a
hash of the row instead of meeting in one partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.keys import match_key
from strata.operators.materialize import known_rows, materialize

# Row limit; a broadcast table is held in memory by every executor.
BROADCAST_ROWS = 2_000_000
# Groups that rows with a NULL key are spread over.
NULL_GROUPS = 1024


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; a materialised input is counted from its footers."""
    rows = known_rows(df)
    return (df.count() if rows is None else rows) <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    return F.broadcast(df) if is_small(df, max_rows) else df


def with_match_key(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Add a normalised string join key (trailing spaces removed, upper-cased)."""
    return df.withColumn(alias, match_key(column))


def skew_safe_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    *,
    broadcast_rows: int = BROADCAST_ROWS,
    right_is_small: bool | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key, keeping every left row.

    NULL keys never match.  Every matching pair is a row (no de-duplication).
    ``right_is_small`` may carry a size decision already made for ``right``.
    """
    if right_is_small is None:
        right_is_small = is_small(right, broadcast_rows)
    if right_is_small:
        return left.join(F.broadcast(right), F.col(left_key) == F.col(right_key), "left")
    group = F.when(F.col(left_key).isNull(), F.pmod(F.xxhash64(*left.columns), F.lit(NULL_GROUPS)) + 1).otherwise(F.lit(0))
    spread, filed = left.withColumn("_group", group), right.withColumn("_filed", F.lit(0).cast("bigint"))
    return spread.join(filed, (F.col(left_key) == F.col(right_key)) & (F.col("_group") == F.col("_filed")), "left").drop("_group", "_filed")


def flag_matches(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **join_options) -> DataFrame:
    """``left`` with ``_matched`` true where its key equals some right key (NULL never matches).

    The right side is reduced to its distinct non-NULL keys (partially
    aggregated), so joining it cannot multiply left rows; the join itself is
    the skew-safe left join.  The keys are stored, so that finding out how many
    there are doesn't compute the right side twice.
    """
    keys = materialize(
        right.select(right_key.alias("_match_key"))
        .where(F.col("_match_key").isNotNull())
        .distinct()
        .withColumn("_matched", F.lit(True)),
        "match-keys",
    )
    probe = left.withColumn("_probe_key", left_key)
    joined = skew_safe_left_join(probe, keys, "_probe_key", "_match_key", **join_options)
    return joined.drop("_probe_key", "_match_key")


def rows_matching(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **join_options) -> DataFrame:
    """Left rows whose key equals some right key, each left row at most once (a semi join)."""
    return flag_matches(left, right, left_key, right_key, **join_options).where(F.col("_matched")).drop("_matched")


def rows_not_matching(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column, **join_options) -> DataFrame:
    """Left rows whose key equals no right key; a NULL left key is reported (an anti join)."""
    return flag_matches(left, right, left_key, right_key, **join_options).where(F.col("_matched").isNull()).drop("_matched")
