"""Continuous ingestion of landed sales extract files.

The landing folder receives Parquet files of raw lines (file name, target table,
line number, line, arrival time).  The lines of a landed file may be spread over
any number of Parquet files and arrive in different micro-batches.  Each
micro-batch is handled in ``foreachBatch``:

* a line is known by its file name and number; lines that an earlier batch has
  stored are skipped, so files that land again are not loaded twice (resent files
  have their own names and do load);
* lines are checked and cleaned exactly like the batch load;
* accepted lines, rejected lines and partial daily totals are written per landed
  file under ``batch_id=<n>`` with overwrite, so a batch replayed after a failure
  rewrites the same output instead of adding to it.

Whether a landed file fails depends on all its rejects so far.  This is decided
when results are read: a file whose rejects pass the limit in a later batch takes
its earlier lines and totals back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.materialize import materialize
from strata.plans.ingest import SALES_TABLE, clean_sales_lines, daily_totals
from strata.sources import extracts
from strata.sources.contracts import EXTRACT_LINES
from strata.sources.tables import read_if_exists

LINES_SCHEMA = EXTRACT_LINES

ACCEPTED = "accepted"
REJECTED = "rejected"
HANDLED = "handled_lines"
TOTALS = "daily_totals"

OUTPUT_COLUMNS = [
    "file_name",
    "line_no",
    "sls_ord_num",
    "sls_prd_key",
    "sls_cust_id",
    "sls_order_dt",
    "sls_ship_dt",
    "sls_due_dt",
    "sls_sales",
    "sls_quantity",
    "sls_price",
]


def landed_lines(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of raw landed lines from a Parquet file, or all those in a folder, oldest first."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", "*.parquet").option("latestFirst", False)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark takes a plain path for a folder; as a pattern it may name a single file as well.
    landing = landing_dir.rstrip("/")
    return reader.parquet(f"{landing[:-1]}[{landing[-1]}]")


def _batch_path(root: str, name: str, batch_id: int) -> str:
    return os.path.join(root, name, f"batch_id={batch_id}")


def _read_partitions(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    full = f"{schema}, batch_id long"
    found = read_if_exists(spark, os.path.join(root, name), full)
    return found if found is not None else spark.createDataFrame([], full)


def _new_sales_lines(batch: DataFrame, output_root: str, batch_id: int) -> DataFrame:
    """Sales lines of this batch that no earlier batch has stored."""
    earlier = _read_partitions(batch.sparkSession, output_root, HANDLED, "file_name string, line_no bigint").where(F.col("batch_id") < batch_id)
    sales = batch.where(F.col("target_table") == SALES_TABLE)
    return sales.join(earlier.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").select(*batch.columns)


def _checked_batch(batch: DataFrame, batch_id: int, output_root: str) -> DataFrame:
    """Check the new lines of a batch; stores the rejects and the numbers of all lines.

    Returns the cleaned lines of the accepted ones, whatever becomes of their file.
    """
    checked = materialize(extracts.checked_lines(_new_sales_lines(batch, output_root, batch_id), (SALES_TABLE,)), "checked-lines")
    rejected = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "target_table", "line", "reason")
    rejected.write.mode("overwrite").parquet(_batch_path(output_root, REJECTED, batch_id))
    checked.select("file_name", "line_no").write.mode("overwrite").parquet(_batch_path(output_root, HANDLED, batch_id))
    return clean_sales_lines(extracts.typed_rows(checked.where(F.col("reason").isNull()), SALES_TABLE))


def ingest_batch(batch: DataFrame, batch_id: int, output_root: str) -> None:
    """Check, clean and write one micro-batch of landed lines (idempotent per ``batch_id``)."""
    accepted = _checked_batch(batch, batch_id, output_root).select(*OUTPUT_COLUMNS)
    accepted.write.mode("overwrite").parquet(_batch_path(output_root, ACCEPTED, batch_id))


def totals_batch(batch: DataFrame, batch_id: int, output_root: str) -> None:
    """Write one micro-batch's partial totals per landed file and day (idempotent per ``batch_id``)."""
    partial = daily_totals(_checked_batch(batch, batch_id, output_root), "file_name")
    partial.write.mode("overwrite").parquet(_batch_path(output_root, TOTALS, batch_id))


def start(
    stream: DataFrame, output_root: str, checkpoint_location: str, handler, available_now: bool = True
) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_location).foreachBatch(
        lambda df, batch_id: handler(df, batch_id, output_root)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def rejected_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """Every rejected line so far, with its reason."""
    return _read_partitions(spark, output_root, REJECTED, "file_name string, line_no bigint, target_table string, line string, reason string").drop("batch_id")


def _of_good_files(df: DataFrame, output_root: str) -> DataFrame:
    """Rows whose landed file has not failed so far."""
    failed = rejected_lines(df.sparkSession, output_root).groupBy("file_name").count().where(F.col("count") > extracts.MAX_REJECTS)
    return df.join(failed, "file_name", "left_anti")


def accepted_lines(spark: SparkSession, output_root: str) -> DataFrame:
    """Every accepted, cleaned line written so far by the ingestion stream, without failed files."""
    schema = (
        "file_name string, line_no bigint, sls_ord_num string, sls_prd_key string, sls_cust_id bigint, "
        "sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"
    )
    return _of_good_files(_read_partitions(spark, output_root, ACCEPTED, schema), output_root).select(*OUTPUT_COLUMNS)


def current_totals(spark: SparkSession, output_root: str) -> DataFrame:
    """The running daily totals over all landed files that have not failed."""
    schema = "file_name string, order_date date, lines bigint, total_sales bigint, total_quantity bigint"
    partial = _of_good_files(_read_partitions(spark, output_root, TOTALS, schema), output_root)
    return partial.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in ("lines", "total_sales", "total_quantity")])


def run_sales_ingestion(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every landed file available now, then return all accepted lines so far."""
    q = start(landed_lines(spark, landing_dir, max_files_per_trigger), output_root, checkpoint_location, ingest_batch)
    q.awaitTermination()
    return accepted_lines(spark, output_root)


def run_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    output_root: str,
    checkpoint_location: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Update the daily totals with every landed file available now and return them."""
    q = start(landed_lines(spark, landing_dir, max_files_per_trigger), output_root, checkpoint_location, totals_batch)
    q.awaitTermination()
    return current_totals(spark, output_root)
