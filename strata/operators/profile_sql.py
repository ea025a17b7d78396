"""Reference SQL (DuckDB dialect) for the bronze column profiles, used to test them."""

from pyspark.sql import types as T

from strata.sources.contracts import BRONZE, TEXT_LIMIT


def _profile_select(table: str, column: str, is_string: bool) -> str:
    lengths = (
        f"CAST(min(length({column})) AS INTEGER), CAST(max(length({column})) AS INTEGER)"
        if is_string
        else "CAST(NULL AS INTEGER), CAST(NULL AS INTEGER)"
    )
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
        f"count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values, {lengths} FROM {table}"
    )


def _violation_select(table: str, column: str) -> str:
    n = f"length(rtrim({column}, ' '))"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS violations, "
        f"CAST(max({n}) AS INTEGER) AS max_length FROM {table} WHERE {n} > {TEXT_LIMIT}"
    )


PROFILE_BRONZE_COLUMNS_SQL = "\nUNION ALL\n".join(
    _profile_select(t, f.name, isinstance(f.dataType, T.StringType)) for t, s in BRONZE.items() for f in s.fields
)

TEXT_LENGTH_VIOLATIONS_SQL = (
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        _violation_select(t, f.name) for t, s in BRONZE.items() for f in s.fields if isinstance(f.dataType, T.StringType)
    )
    + "\n) v WHERE violations > 0"
)
