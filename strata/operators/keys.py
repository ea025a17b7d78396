"""Dense, ordered surrogate keys computed without a single-partition sort.

``row_number()`` over an unpartitioned window funnels every row through one task.
Instead the rows are range-partitioned and sorted by the key order, each row
records its partition and position, the result is written once below the
checkpoint folder so the sampled range boundaries are fixed, and a tiny
per-partition count gives each partition's offset.  The counts have one row per
partition, so bringing them to the driver is bounded by the partition count, not
by the data; the offsets then enter the plan as a literal lookup, and every
later reference to the keyed table is a plain scan and projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName
from strata.operators.materialize import known_rows, materialize, with_known_rows

_PART, _POS, _ROWS = "_sk_part", "_sk_pos", "_sk_rows"


def _ascending(c: ColumnOrName) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_first()


def with_surrogate_key(df: DataFrame, order: Sequence[ColumnOrName], name: str) -> DataFrame:
    """Prepend ``name`` numbering the rows 1..N in ``order`` (column names sort ascending, NULLs first).

    Give a total order (every column as a tie-breaker) so the numbering is
    reproducible; rows that tie on every column are interchangeable.
    """
    columns = df.columns
    tagged = df.orderBy(*[_ascending(c) for c in order]).select(
        "*",
        F.spark_partition_id().alias(_PART),
        # Partition index in the upper bits, position within the sorted partition below.
        F.monotonically_increasing_id().alias(_POS),
    )
    staged = materialize(tagged, "surrogate-keys")
    counts = {r[_PART]: r[_ROWS] for r in staged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_ROWS)).collect()}
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets] or [F.lit(0).cast("long")]), F.col(_PART) + 1)
    local_pos = F.col(_POS) - F.shiftleft(F.col(_PART).cast("long"), 33)
    keyed = staged.select((offset + local_pos + F.lit(1)).cast("long").alias(name), *[F.col(c) for c in columns])
    return with_known_rows(keyed, known_rows(staged))
