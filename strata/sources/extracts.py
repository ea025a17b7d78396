"""Parsing landed extract files, kept as one row per raw line.

A landed file arrives as rows ``(file_name, target_table, line_no, line,
arrived_at)``.  Lines are bound to the target table's columns by position:

* line 1 of every file is skipped, header or not;
* one trailing carriage return is dropped;
* the line is split at every comma (quotes are ordinary characters) and must
  give exactly as many fields as the table has columns;
* an empty field is NULL; integers are an optional minus and digits within the
  column's range; dates are ``yyyy-MM-dd`` and must exist; timestamps are
  ``yyyy-MM-dd HH:mm:ss``; text is kept exactly and may not exceed 50 characters.

A line breaking a rule is rejected with the first problem found.  A file with
more than ``MAX_REJECTS`` rejected lines loads nothing.  The per-file decision
is a partially aggregated count, never a window over a whole file, so one huge
file does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.joins import broadcast_if_small
from strata.operators.materialize import materialize
from strata.sources.contracts import BRONZE, TEXT_LIMIT

MAX_REJECTS = 10

LINE_COLUMNS = ["file_name", "target_table", "line_no", "line", "arrived_at"]

_INT_PATTERN = r"^-?[0-9]+\z"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _body(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, char_length(line) - 1)")).otherwise(line)


FIELDS = "_fields"


def _fields() -> Column:
    """The split line; projected once as its own column so checks do not re-split it."""
    return F.col(FIELDS)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn(FIELDS, F.split(_body(F.col("line")), ",", -1))


def _parse_field(raw: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, is-valid) for one non-empty field."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        value = raw.try_cast(dtype)
        return value, raw.rlike(_INT_PATTERN) & value.isNotNull()
    if isinstance(dtype, T.DateType):
        value = F.try_to_date(raw, "yyyy-MM-dd")
        return value, raw.rlike(_DATE_PATTERN) & value.isNotNull()
    if isinstance(dtype, T.TimestampNTZType):
        def part(start: int, length: int) -> Column:
            return F.substring(raw, start, length).try_cast("int")

        value = F.try_make_timestamp_ntz(
            years=part(1, 4), months=part(6, 2), days=part(9, 2), hours=part(12, 2), mins=part(15, 2), secs=part(18, 2)
        )
        valid = raw.rlike(_TIMESTAMP_PATTERN) & value.isNotNull()
        return F.when(valid, value), valid
    if isinstance(dtype, T.StringType):
        return raw, F.char_length(raw) <= TEXT_LIMIT
    raise TypeError(f"unsupported column type {dtype}")


def _field(fields: Column, i: int) -> Column:
    return F.get(fields, i)


def reject_reason(table: str) -> Column:
    """The first problem of a line (NULL when the line parses) for ``table``'s layout."""
    schema = BRONZE[table]
    fields = _fields()
    n = len(schema.fields)
    checks = [F.when(F.size(fields) != n, F.lit(f"expected {n} fields"))]
    for i, f in enumerate(schema.fields):
        raw = _field(fields, i)
        _, valid = _parse_field(raw, f.dataType)
        kind = "text too long" if isinstance(f.dataType, T.StringType) else f"bad {f.dataType.simpleString()}"
        checks.append(F.when((raw != F.lit("")) & ~valid, F.lit(f"{kind} in {f.name}")))
    return F.coalesce(*checks)


def typed_columns(table: str) -> list[Column]:
    """The table's columns parsed from a line (meaningful for accepted lines)."""
    fields = _fields()
    out = []
    for i, f in enumerate(schema_fields(table)):
        raw = _field(fields, i)
        value, _ = _parse_field(raw, f.dataType)
        out.append(F.when(raw != F.lit(""), value).cast(f.dataType).alias(f.name))
    return out


def schema_fields(table: str) -> list[T.StructField]:
    return list(BRONZE[table].fields)


def checked_lines(lines: DataFrame, tables: tuple[str, ...] | None = None) -> DataFrame:
    """Data lines (line 1 skipped) of every file, with ``reason`` NULL when a line parses."""
    reason = None
    for table in tables or tuple(BRONZE):
        branch = F.col("target_table") == F.lit(table)
        reason = F.when(branch, reject_reason(table)) if reason is None else reason.when(branch, reject_reason(table))
    reason = reason.otherwise(F.lit("unknown target table"))
    return with_fields(lines.where(F.col("line_no") > 1)).select(*LINE_COLUMNS, reason.alias("reason"))


def file_summary(checked: DataFrame) -> DataFrame:
    """One row per file: data lines, rejected lines and whether the file fails."""
    return (
        checked.groupBy("file_name")
        .agg(
            F.first("target_table").alias("target_table"),
            F.min("arrived_at").alias("arrived_at"),
            F.count(F.lit(1)).alias("data_lines"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_lines"),
        )
        .withColumn("file_failed", F.col("rejected_lines") > MAX_REJECTS)
    )


def check_lines(lines: DataFrame, tables: tuple[str, ...] | None = None) -> tuple[DataFrame, DataFrame]:
    """Check every data line once and summarise every file; both results are materialised.

    Reading the stored outcome keeps the optimizer from re-splitting a line
    inside every pushed-down predicate, and lets the rows, the quarantine and the
    file report all derive from one parse.
    """
    checked = materialize(checked_lines(lines, tables), "checked-lines")
    summary = materialize(file_summary(checked), "file-summary")
    return checked, summary


def all_files(lines: DataFrame, summary: DataFrame | None = None) -> DataFrame:
    """Every landed file, including those with no data line, with its summary (zeros when empty)."""
    files = lines.groupBy("file_name").agg(
        F.first("target_table").alias("target_table"), F.min("arrived_at").alias("arrived_at")
    )
    if summary is None:
        summary = file_summary(checked_lines(lines))
    summary = summary.select("file_name", "data_lines", "rejected_lines", "file_failed")
    return files.join(summary, "file_name", "left").select(
        "file_name",
        "target_table",
        "arrived_at",
        F.coalesce("data_lines", F.lit(0)).alias("data_lines"),
        F.coalesce("rejected_lines", F.lit(0)).alias("rejected_lines"),
        F.coalesce("file_failed", F.lit(False)).alias("file_failed"),
    )


def rejects_from(checked: DataFrame, summary: DataFrame) -> DataFrame:
    """Rejected lines of already checked lines, flagged with their file's outcome."""
    failed = broadcast_if_small(summary.select("file_name", "file_failed"))
    return (
        checked.where(F.col("reason").isNotNull())
        .join(failed, "file_name", "left")
        .select("file_name", "line_no", "target_table", "line", "reason", "file_failed")
    )


def extract_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected data line with its reason and whether its whole file fails."""
    return rejects_from(*check_lines(lines))


def failed_extract_files(lines: DataFrame) -> DataFrame:
    """Files with more than ``MAX_REJECTS`` rejected lines; they load nothing."""
    _, summary = check_lines(lines)
    return (
        summary.where(F.col("file_failed"))
        .select("file_name", "target_table", "arrived_at", "data_lines", "rejected_lines")
    )


def accepted_from(checked: DataFrame, summary: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from already checked lines, leaving out failed files."""
    failed = broadcast_if_small(
        summary.where(F.col("file_failed")).select(F.col("file_name").alias("_failed_file"))
    )
    accepted = checked.where(F.col("reason").isNull() & (F.col("target_table") == F.lit(table))).join(
        failed, F.col("file_name") == F.col("_failed_file"), "left_anti"
    )
    return typed_rows(accepted, table)


def typed_rows(accepted: DataFrame, table: str) -> DataFrame:
    """Accepted lines as rows of ``table``, with their origin."""
    return with_fields(accepted.select("file_name", "line_no", "arrived_at", "line")).select(
        "file_name", "line_no", "arrived_at", *typed_columns(table)
    )


def accepted_rows(lines: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from accepted lines of files that do not fail, with their origin."""
    checked, summary = check_lines(lines.where(F.col("target_table") == F.lit(table)), (table,))
    return accepted_from(checked, summary, table)


def parse_sales_extracts(lines: DataFrame) -> DataFrame:
    """Accepted sales lines typed by position, identified by file and line number."""
    return accepted_rows(lines, "crm_sales_details").drop("arrived_at")
