"""Publishing tables so that a failed load never leaves readers without data.

Every write goes to a fresh version folder under the store root.  Only after all
tables of a step are written are their pointers appended to the store's
``_published`` log and the catalog views repointed, so readers keep seeing the
previous complete versions while a run is in progress or after it fails.
Load-log rows (counts and seconds per table) are appended to ``_load_log``.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.materialize import as_stored

POINTER_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("error_class", T.StringType()),
        T.StructField("error_state", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
    ]
)


PUBLISHED_SCHEMA = T.StructType([*POINTER_SCHEMA.fields, T.StructField("version", T.LongType())])


class Superseded(RuntimeError):
    """Another writer has published since the tables were read."""


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """Read a Parquet folder with a known schema, or None when nothing was written there yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def new_run_id() -> str:
    return dt.datetime.now().strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


@dataclass
class Written:
    layer: str
    table: str
    path: str
    rows: int
    seconds: float


class TableStore:
    """Versioned Parquet tables under ``root`` with catalog views named ``<prefix><layer>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.catalog_prefix = catalog_prefix

    # Writing -------------------------------------------------------------------------------
    def write(self, df: DataFrame, layer: str, table: str, run_id: str) -> Written:
        """Write ``df`` as a new version; its rows are counted from the file footers."""
        path = os.path.join(self.root, layer, table, f"{run_id}-{uuid.uuid4().hex[:8]}")
        started = time.monotonic()
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        seconds = time.monotonic() - started
        return Written(layer, table, path, self.spark.read.parquet(path).count(), seconds)

    def last_version(self) -> int:
        """Number of the newest publication, 0 before the first."""
        pointers = read_if_exists(self.spark, self._pointer_path, PUBLISHED_SCHEMA)
        return 0 if pointers is None else pointers.agg(F.max("version")).first()[0] or 0

    def publish(self, written: list[Written], run_id: str, after: int | None = None) -> None:
        """Point readers at the given versions (all of them together, after they are complete).

        Publications are numbered, and each number is a folder that only one
        writer can create.  With ``after``, this one must directly follow that
        number; ``Superseded`` is raised if another writer was faster.
        """
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(w.layer, w.table, w.path, w.rows, run_id, now) for w in written]
        pointers = self.spark.createDataFrame(rows, POINTER_SCHEMA).coalesce(1)
        while True:
            last = self.last_version()
            if after is not None and last != after:
                raise Superseded(f"version {last} was published after version {after} was read")
            try:
                pointers.write.mode("errorifexists").parquet(os.path.join(self._pointer_path, f"version={last + 1}"))
                break
            except AnalysisException as exc:
                if "PATH_ALREADY_EXISTS" not in str(exc):
                    raise
        for w in written:
            self._register_view(w.layer, w.table, w.path)

    def append_log(self, rows: list[tuple], logged_at: dt.datetime | None = None) -> None:
        now = logged_at or dt.datetime.now().replace(microsecond=0)
        full = [(*r, *[None] * (len(LOG_SCHEMA.fields) - 1 - len(r)), now) for r in rows]
        self.spark.createDataFrame(full, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def append_rows(self, df: DataFrame, name: str) -> None:
        """Append ``df`` to a store-level bookkeeping table (quarantine, applied files, run state)."""
        df.write.mode("append").parquet(os.path.join(self.root, name))

    # Reading -------------------------------------------------------------------------------
    def current_path(self, layer: str, table: str) -> str | None:
        pointers = read_if_exists(self.spark, self._pointer_path, PUBLISHED_SCHEMA)
        if pointers is None:
            return None
        latest = (
            pointers.where((F.col("layer") == layer) & (F.col("table_name") == table))
            .orderBy(F.col("version").desc())
            .select("path")
            .limit(1)
            .collect()
        )
        return latest[0]["path"] if latest else None

    def read(self, layer: str, table: str) -> DataFrame:
        path = self.current_path(layer, table)
        if path is None:
            raise LookupError(f"{layer}.{table} has not been published")
        return as_stored(self.spark.read.parquet(path))

    def read_rows(self, name: str, schema: T.StructType | str) -> DataFrame:
        found = read_if_exists(self.spark, os.path.join(self.root, name), schema)
        return found if found is not None else self.spark.createDataFrame([], schema)

    def load_log(self) -> DataFrame:
        return self.read_rows("_load_log", LOG_SCHEMA)

    # Internals ------------------------------------------------------------------------------
    @property
    def _pointer_path(self) -> str:
        return os.path.join(self.root, "_published")

    @property
    def _log_path(self) -> str:
        return os.path.join(self.root, "_load_log")

    def _register_view(self, layer: str, table: str, path: str) -> None:
        db = f"{self.catalog_prefix}{layer}"
        location = os.path.join(self.root, "_catalog", f"{db}.db")
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{location}'")
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{table}` AS SELECT * FROM parquet.`{path}`")
