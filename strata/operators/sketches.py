"""Frequent items in one pass with Misra-Gries summaries.

Each partition keeps at most ``k`` counters: every Arrow batch's exact value
counts are merged into the partition's summary, and whenever more than ``k``
keys remain, the (k+1)-th largest count is subtracted from all of them and
non-positive counters are dropped.  A partition of ``n_i`` rows then
under-estimates any key by at most ``n_i / (k + 1)``.  Partition summaries are
summed with an ordinary grouped aggregation, so the merged estimate of a key is
below its true count by at most ``n / (k + 1)``, where ``n`` is the row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY, _COUNT, _IS_TOTAL = "item", "estimate", "is_row_total"


def frequent_items(df: DataFrame, column: str, min_share: float, error: float) -> DataFrame:
    """Values of ``column`` on at least ``min_share`` of all rows, with estimated counts.

    Every value on at least ``min_share`` of the rows is returned, no value on
    fewer than ``min_share - error`` of them is, and each ``estimate`` is at most
    ``error * n`` below the true count.  NULL is not an item.  Output columns:
    ``item``, ``estimate``, ``share`` (estimate / n) and ``rows`` (n).
    """
    k = int(1.0 / error)
    key, count, is_total = _KEY, _COUNT, _IS_TOTAL

    # Defined here so it is shipped to the executors by value and needs only pandas there.
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        rows = 0
        for batch in batches:
            values = batch[key]
            rows += len(values)
            summary = summary.add(values.dropna().value_counts(), fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        out = pd.DataFrame({key: summary.index.astype(object), count: summary.to_numpy(dtype="int64"), is_total: False})
        total = pd.DataFrame({key: [None], count: [rows], is_total: [True]})
        yield pd.concat([out, total], ignore_index=True)

    schema = f"{_KEY} string, {_COUNT} long, {_IS_TOTAL} boolean"
    summaries = df.select(F.col(column).cast("string").alias(_KEY)).mapInPandas(summarise, schema)
    merged = summaries.groupBy(_IS_TOTAL, _KEY).agg(F.sum(_COUNT).alias(_COUNT))
    # The merged table has at most k rows per partition plus one total, so a
    # global window over it is small.
    n = F.max(F.when(F.col(_IS_TOTAL), F.col(_COUNT))).over(Window.partitionBy())
    with_n = merged.select("*", n.alias("rows")).where(~F.col(_IS_TOTAL))
    threshold = (min_share - error) * F.col("rows")
    return with_n.where(F.col(_COUNT) >= threshold).select(
        _KEY, _COUNT, (F.col(_COUNT) / F.col("rows")).alias("share"), "rows"
    )
