"""Reading the bronze layer: typed tables and raw extract files.

Raw extract files are read as numbered lines (``read_landed_files``) and typed
by ``strata.sources.extracts``, which applies the warehouse's positional rules
and quarantines every line that breaks them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.contracts import BRONZE, STORED, conform_schema


def table_path(source_dir: str, table: str) -> str:
    return os.path.join(source_dir, f"{table}.parquet")


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one stored table as Parquet (column pruning and filters reach the scan).

    Known tables are read with their declared schema, which spares reading file
    footers to infer it.
    """
    reader = spark.read
    if table in STORED:
        reader = reader.schema(STORED[table])
    return reader.parquet(table_path(source_dir, table))


def read_bronze(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a bronze table and conform it to its declared contract."""
    return conform_schema(read_table(spark, source_dir, table), BRONZE[table])


def read_landed_files(spark: SparkSession, paths: str | list[str], target_table: str, arrived_at=None) -> DataFrame:
    """Raw extract files as landed lines: one row per line with its 1-based number in its file.

    Lines are split on line feeds only, so a carriage return stays at the end of
    a line, as the line parser expects.  Files are read in splits by many tasks;
    each line's number is its position within its split plus the lines of the
    file's earlier splits, found from a small per-split count, so no file passes
    whole through one task.  ``arrived_at`` defaults to each file's modification
    time.
    """
    from strata.operators.joins import broadcast_if_small
    from strata.operators.materialize import materialize

    raw = spark.read.option("lineSep", "\n").text(paths)
    tagged = raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("_modified"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_row"),
    )
    # Row ids are only stable for one execution, so fix them before counting.
    staged = materialize(tagged, "landed-lines")
    blocks = staged.groupBy("file_name", "_block").agg(
        F.min("_row").alias("_first_row"), F.count(F.lit(1)).alias("_lines")
    )
    # One row per file split: small enough for a window per file.
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name", "_block", "_first_row", F.coalesce(F.sum("_lines").over(before), F.lit(0)).alias("_earlier")
    )
    # One row per split of the input, so broadcast only after checking its size.
    numbered = staged.join(broadcast_if_small(blocks), ["file_name", "_block"]).select(
        "file_name",
        F.lit(target_table).alias("target_table"),
        (F.col("_earlier") + F.col("_row") - F.col("_first_row") + 1).alias("line_no"),
        "line",
        (F.lit(arrived_at) if arrived_at is not None else F.col("_modified")).cast("timestamp_ntz").alias("arrived_at"),
    )
    return numbered


def landed_lines_at(spark: SparkSession, landing: str | dict[str, str]) -> DataFrame:
    """Landed lines from a landing location.

    ``landing`` is either a folder of Parquet files in the landed-lines layout
    (file name, target table, line number, line, arrival time), or a mapping of
    bronze table name to a folder of raw extract files for that table.
    """
    if isinstance(landing, str):
        return spark.read.schema(STORED["extract_lines"]).parquet(landing)
    frames = [read_landed_files(spark, path, table) for table, path in landing.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
