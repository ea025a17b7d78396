"""Row histories: keep the newest version per key, derive version end dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col


def keep_latest(df: DataFrame, keys: Sequence[ColumnOrName], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (give a total order for determinism).

    NULL keys form one group.  Spark plans ``row_number() = 1`` as a
    WindowGroupLimit on *both* sides of the shuffle, so every map task forwards
    at most one row per key and a hot key (or the NULL group) cannot overload
    the reducer.
    """
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def version_end_date(start: ColumnOrName, keys: Sequence[ColumnOrName], order: Sequence[Column]) -> Column:
    """The day before the next version's start within ``keys``; NULL for the last version.

    ``order`` sorts the versions (start first, then tie-breakers).  Two versions
    with the same start give an end date before the start, as the source does.
    """
    w = Window.partitionBy(*[as_col(k) for k in keys]).orderBy(*order)
    return F.date_sub(F.lead(as_col(start)).over(w).cast("date"), 1)


# A key with more versions than this gets its end dates from the distributed lead.
HOT_GROUP_ROWS = 1_000_000

_P, _M = "_ve_part", "_ve_pos"


def with_version_end(
    df: DataFrame,
    start: str,
    key: str,
    order: Sequence[Column],
    name: str,
    max_group_rows: int = HOT_GROUP_ROWS,
) -> DataFrame:
    """Add ``name``: the day before the next version's start within ``key`` (NULL for the last).

    One small aggregation finds the largest key group (NULL keys are one group).
    When every group is at most ``max_group_rows`` rows, a window per key is
    used.  Otherwise the rows are range-partitioned and sorted by (key, order),
    so a hot key spreads over many partitions; each row takes the next row of
    its partition, and the last row of a partition takes the first row of the
    next non-empty partition, from a table with one row per partition.
    """
    largest = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n")).first()[0] or 0
    if largest <= max_group_rows:
        return df.withColumn(name, version_end_date(start, [key], order))
    return _distributed_version_end(df, start, key, order, name)


def _distributed_version_end(df: DataFrame, start: str, key: str, order: Sequence[Column], name: str) -> DataFrame:
    from strata.operators.materialize import materialize

    columns = df.columns
    tagged = df.orderBy(F.col(key).asc_nulls_first(), *order).select(
        "*", F.spark_partition_id().alias(_P), F.monotonically_increasing_id().alias(_M)
    )
    staged = materialize(tagged, "versions")
    firsts = staged.groupBy(_P).agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col(start).alias("s")), F.col(_M)).alias("_first")
    )
    # One row per non-empty partition: a global window over it is small.
    boundary = firsts.select(_P, F.lead("_first").over(Window.orderBy(_P)).alias("_next_first"))
    within = Window.partitionBy(_P).orderBy(_M)
    is_last = F.lead(_M).over(within).isNull()
    next_key = F.when(is_last, F.col("_next_first.k")).otherwise(F.lead(key).over(within))
    next_start = F.when(is_last, F.col("_next_first.s")).otherwise(F.lead(start).over(within))
    has_next = F.when(is_last, F.col("_next_first").isNotNull()).otherwise(F.lit(True))
    same_key = has_next & next_key.eqNullSafe(F.col(key))
    end = F.when(same_key, F.date_sub(next_start.cast("date"), 1))
    return staged.join(F.broadcast(boundary), _P).select(*[F.col(c) for c in columns], end.alias(name))
