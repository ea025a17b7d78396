"""Cutting lineage through the cluster's reliable checkpoint folder.

Anything that must be computed exactly once (sampled range boundaries, a
dimension whose keys a fact will reference) is written as a Parquet table into
a fresh folder below ``spark.checkpoint.dir`` and read back.  The written table
survives executor loss and carries exact on-disk size statistics for the planner.
The folder is read from the session; only a local master (where every task runs
on this machine) falls back to a temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

ROWS_ATTRIBUTE = "strata_rows"
PATH_ATTRIBUTE = "strata_path"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names; an error when none is set."""
    try:
        sc = spark.sparkContext
    except Exception:
        # Sessions without a local SparkContext (remote clients) only have the setting.
        sc = None
    path = sc.getCheckpointDir() if sc is not None else None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path and sc is not None:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path and sc is not None and sc.master.startswith("local"):
        # A local master runs every task on this machine, so its own temporary
        # folder is the shared folder.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="strata-checkpoints-"))
        path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    root = checkpoint_dir(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, purpose: str = "staged") -> DataFrame:
    """Compute ``df`` once, write it below the checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path, compression="zstd")
    written = as_stored(spark.read.parquet(path))
    setattr(written, PATH_ATTRIBUTE, path)
    return written


def release(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned and that nothing will read again."""
    for df in tables:
        spark, path = df.sparkSession, getattr(df, PATH_ATTRIBUTE)
        # Remote clients can't reach the files; these stay until the folder is cleaned.
        if hasattr(spark, "_jvm"):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def shuffles_removed_early(spark: SparkSession) -> Iterator[None]:
    """Jobs run within it give back the disk of their shuffles as they end, not when the driver next collects its garbage."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def as_stored(df: DataFrame) -> DataFrame:
    """Mark a DataFrame that only reads Parquet files, so that its rows can be counted from their footers."""
    setattr(df, ROWS_ATTRIBUTE, None)
    return df


def stored(df: DataFrame) -> DataFrame:
    """``df`` itself if it is materialised, else its materialised rows, for reading them several times."""
    return df if getattr(df, ROWS_ATTRIBUTE, -1) != -1 else materialize(df)


def with_known_rows(df: DataFrame, rows: int) -> DataFrame:
    setattr(df, ROWS_ATTRIBUTE, rows)
    return df


def known_rows(df: DataFrame) -> int | None:
    """The exact row count of a materialised DataFrame; None for others.

    The count comes from the Parquet footers, on first use.
    """
    rows = getattr(df, ROWS_ATTRIBUTE, -1)
    if rows is None:
        rows = df.count()
        setattr(df, ROWS_ATTRIBUTE, rows)
    return None if rows == -1 else rows
