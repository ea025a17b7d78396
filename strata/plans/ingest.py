"""Landed sales lines: cleaning accepted lines and measuring how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import int_to_date, repair_price, repair_sales
from strata.functions.measures import AS_WRITTEN
from strata.sources import extracts

SALES_TABLE = "crm_sales_details"


def clean_sales_lines(accepted: DataFrame, rule: str = AS_WRITTEN) -> DataFrame:
    """Apply the silver sales rules to typed landed lines, keeping file, line and arrival."""
    return accepted.select(
        "file_name",
        "line_no",
        "arrived_at",
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        int_to_date("sls_order_dt").alias("sls_order_dt"),
        int_to_date("sls_ship_dt").alias("sls_ship_dt"),
        int_to_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price", rule).alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def cleaned_sales_extracts(lines: DataFrame) -> DataFrame:
    """Accepted landed sales lines (files that do not fail), cleaned like silver sales."""
    return clean_sales_lines(extracts.accepted_rows(lines, SALES_TABLE))


def sales_extract_lateness(lines: DataFrame) -> DataFrame:
    """Accepted sales lines counted by arrival day and days between order date and arrival."""
    cleaned = cleaned_sales_extracts(lines).where(F.col("sls_order_dt").isNotNull())
    arrival = F.to_date("arrived_at")
    return cleaned.groupBy(
        arrival.alias("arrival_date"), F.datediff(arrival, F.col("sls_order_dt")).alias("lateness_days")
    ).agg(F.count(F.lit(1)).alias("lines"))


def daily_totals(cleaned: DataFrame, *also_by: str) -> DataFrame:
    """Lines, sales and quantity per cleaned order date (NULL dates are one row), and per ``also_by``."""
    return cleaned.groupBy(*also_by, F.col("sls_order_dt").alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("sls_sales").cast("bigint")).alias("total_sales"),
        F.sum(F.col("sls_quantity").cast("bigint")).alias("total_quantity"),
    )


def resent_extract_files(lines: DataFrame) -> DataFrame:
    """Landed files whose lines all equal those of an earlier file, with that file's name.

    Files are compared by 128 bits of hashes over their distinct lines, so only
    one small row per line is shuffled, and one per file after that.
    """
    content = ("target_table", "line_no", "line")
    marks = lines.groupBy("file_name", F.xxhash64(*content).alias("h1"), F.xxhash64(F.lit("second"), *content).alias("h2")).agg(F.min("arrived_at").alias("arrived_at"))
    files = marks.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("lines"), F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")
    )
    same = ["lines", "x1", "x2"]
    originals = files.groupBy(*same).agg(F.min(F.struct("arrived_at", "file_name")).alias("_first"), F.count(F.lit(1)).alias("_files")).where("_files > 1")
    return files.join(originals, same).where("file_name != _first.file_name").select("file_name", "arrived_at", F.col("_first.file_name").alias("original_file"), "lines")
