"""Column profiles of whole tables: one aggregation pass per table.

Each table is summarised by a single ``agg`` whose one result row is turned into
one row per column with ``explode`` on the executors, so profiles of any width
stay inside Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.contracts import TEXT_LIMIT, over_text_limit


def _is_string(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, T.StringType)


def _unpivot(summary: DataFrame, table: str, per_column: list[tuple[str, list[Column]]], names: list[str]) -> DataFrame:
    structs = [
        F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), *[v.alias(n) for v, n in zip(values, names)])
        for col, values in per_column
    ]
    return summary.select(F.explode(F.array(*structs)).alias("p")).select("p.*")


# log2 of the HLL sketch size: 2^14 buckets give about 0.8% relative standard error.
HLL_LG_K = 14


def sketch_input(df: DataFrame, column: str) -> Column:
    """The column in a type the HLL sketch accepts; other types compare through their text form."""
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return col
    return col.cast("string")


def approx_distinct(df: DataFrame, column: str, lg_k: int = HLL_LG_K) -> Column:
    """Estimated distinct non-NULL values from a mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketch_input(df, column), lg_k))


def profile_columns(df: DataFrame, table: str, approximate: bool = False) -> DataFrame:
    """Row count, NULL count and distinct count of every column (plus text lengths when exact).

    Distinct values compare exactly as stored.  ``approximate`` uses HLL sketches
    instead of exact distinct counts, avoiding the per-column shuffle of distinct
    values; sketches are mergeable, so partial results combine map-side.
    """
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"_n{i}"))
        if approximate:
            aggs.append(approx_distinct(df, c).alias(f"_d{i}"))
        else:
            aggs.append(F.count_distinct(col).alias(f"_d{i}"))
            if _is_string(df, c):
                aggs.append(F.min(F.char_length(col)).alias(f"_lo{i}"))
                aggs.append(F.max(F.char_length(col)).alias(f"_hi{i}"))
    summary = df.agg(*aggs)
    per_column = []
    for i, c in enumerate(df.columns):
        values = [F.col("_rows"), F.col(f"_n{i}"), F.col(f"_d{i}").cast("bigint")]
        if not approximate:
            if _is_string(df, c):
                values += [F.col(f"_lo{i}").cast("int"), F.col(f"_hi{i}").cast("int")]
            else:
                values += [F.lit(None).cast("int"), F.lit(None).cast("int")]
        per_column.append((c, values))
    if approximate:
        names = ["row_count", "nulls", "approx_distinct"]
    else:
        names = ["row_count", "nulls", "distinct_values", "min_length", "max_length"]
    return _unpivot(summary, table, per_column, names)


def text_length_violations(df: DataFrame, table: str, limit: int = TEXT_LIMIT) -> DataFrame:
    """Per string column: values longer than ``limit`` (trailing spaces ignored) and the longest such length."""
    strings = [c for c in df.columns if _is_string(df, c)]
    if not strings:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, violations bigint, max_length int"
        )
    aggs = []
    for i, c in enumerate(strings):
        too_long = over_text_limit(F.col(c), limit)
        aggs.append(F.count_if(too_long).alias(f"_v{i}"))
        aggs.append(F.max(F.when(too_long, F.char_length(F.rtrim(F.col(c))))).alias(f"_m{i}"))
    summary = df.agg(*aggs)
    per_column = [(c, [F.col(f"_v{i}"), F.col(f"_m{i}").cast("int")]) for i, c in enumerate(strings)]
    return _unpivot(summary, table, per_column, ["violations", "max_length"]).where(F.col("violations") > 0)
