"""Reference SQL (DuckDB dialect) for landed-extract parsing, used to test it.

The per-table expressions are spelled out from the bronze contracts so the SQL
states the same layout rules as the Spark parser.
"""

from __future__ import annotations

from pyspark.sql import types as T

from strata.sources.contracts import BRONZE, TEXT_LIMIT

_BODY = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_FIELDS = f"string_split({_BODY}, ',')"


def _valid(f: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return f"(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS INTEGER) IS NOT NULL)"
    if isinstance(dtype, T.LongType):
        return f"(regexp_full_match({f}, '-?[0-9]+') AND TRY_CAST({f} AS BIGINT) IS NOT NULL)"
    if isinstance(dtype, T.DateType):
        return f"(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({f}, '%Y-%m-%d') IS NOT NULL)"
    if isinstance(dtype, T.TimestampNTZType):
        return (
            f"(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"AND try_strptime({f}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
        )
    return f"(length({f}) <= {TEXT_LIMIT})"


def _typed(f: str, dtype: T.DataType) -> str:
    sql_type = {
        T.IntegerType: "INTEGER",
        T.LongType: "BIGINT",
        T.DateType: "DATE",
        T.TimestampNTZType: "TIMESTAMP",
        T.StringType: "VARCHAR",
    }[type(dtype)]
    if isinstance(dtype, T.TimestampNTZType):
        return f"CASE WHEN {f} = '' THEN NULL ELSE CAST(strptime({f}, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END"
    return f"CASE WHEN {f} = '' THEN NULL ELSE CAST({f} AS {sql_type}) END"


def reason_sql(table: str) -> str:
    schema = BRONZE[table]
    n = len(schema.fields)
    parts = [f"CASE WHEN len(fields) != {n} THEN 'expected {n} fields' END"]
    for i, f in enumerate(schema.fields, start=1):
        field = f"fields[{i}]"
        kind = "text too long" if isinstance(f.dataType, T.StringType) else f"bad {f.dataType.simpleString()}"
        parts.append(f"CASE WHEN {field} != '' AND NOT {_valid(field, f.dataType)} THEN '{kind} in {f.name}' END")
    return "coalesce(" + ", ".join(parts) + ")"


_REASON = "CASE target_table " + " ".join(f"WHEN '{t}' THEN {reason_sql(t)}" for t in BRONZE) + " ELSE 'unknown target table' END"

CHECKED_LINES_CTE = f"""
split_lines AS (
  SELECT file_name, target_table, line_no, line, arrived_at, {_FIELDS} AS fields
  FROM extract_lines WHERE line_no > 1),
checked AS (SELECT *, {_REASON} AS reason FROM split_lines),
files AS (
  SELECT file_name, any_value(target_table) AS target_table, min(arrived_at) AS arrived_at,
         count(*) AS data_lines, count(reason) AS rejected_lines, count(reason) > 10 AS file_failed
  FROM checked GROUP BY file_name)"""

EXTRACT_REJECTS_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT j.file_name, j.line_no, j.target_table, j.line, j.reason, f.file_failed
FROM checked j JOIN files f USING (file_name) WHERE j.reason IS NOT NULL"""

FAILED_EXTRACT_FILES_SQL = f"""WITH {CHECKED_LINES_CTE}
SELECT file_name, target_table, arrived_at, data_lines, rejected_lines FROM files WHERE file_failed"""


def accepted_rows_select(table: str) -> str:
    """SELECT of the typed accepted lines of ``table`` (file, line, arrival, columns) over ``checked``/``files``."""
    typed = ", ".join(
        f"{_typed(f'fields[{i}]', f.dataType)} AS {f.name}" for i, f in enumerate(BRONZE[table].fields, start=1)
    )
    return f"""SELECT j.file_name, j.line_no, j.arrived_at, {typed}
FROM checked j JOIN files f USING (file_name)
WHERE j.target_table = '{table}' AND j.reason IS NULL AND NOT f.file_failed"""


ACCEPTED_SALES_CTES = f"""{CHECKED_LINES_CTE},
accepted_sales AS ({accepted_rows_select("crm_sales_details")})"""

PARSE_SALES_EXTRACTS_SQL = f"""WITH {ACCEPTED_SALES_CTES}
SELECT * EXCLUDE (arrived_at) FROM accepted_sales"""
