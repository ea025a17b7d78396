"""Decoding of source-system codes into readable values.

The CRM codes are compared after removing *trailing* spaces and upper-casing, so a
leading space makes a code unknown.  Product lines, ERP genders and countries are
trimmed on both sides first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions._col import ColumnOrName, as_col

UNKNOWN = "Unknown"

# Code -> readable value, as the warehouse documents them.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
COUNTRY = {"DE": "Germany", "US": "United States", "USA": "United States"}


def _decode(normalized: Column, mapping: dict[str, str], default: Column | str = UNKNOWN) -> Column:
    expr = None
    for code, value in mapping.items():
        cond = normalized == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def _crm_code(c: ColumnOrName) -> Column:
    return F.upper(F.rtrim(as_col(c)))


def decode_marital_status(c: ColumnOrName) -> Column:
    """'M' -> Married, 'S' -> Single, anything else (NULL too) -> Unknown."""
    return _decode(_crm_code(c), MARITAL_STATUS)


def decode_crm_gender(c: ColumnOrName) -> Column:
    """'F' -> Female, 'M' -> Male, anything else -> Unknown."""
    return _decode(_crm_code(c), CRM_GENDER)


def decode_product_line(c: ColumnOrName) -> Column:
    """M/R/S/T product line codes, trimmed and case-insensitive."""
    return _decode(F.upper(F.trim(as_col(c))), PRODUCT_LINE)


def decode_erp_gender(c: ColumnOrName) -> Column:
    """F/FEMALE -> Female, M/MALE -> Male, else Unknown; trimmed and case-insensitive."""
    return _decode(F.upper(F.trim(as_col(c))), ERP_GENDER)


def normalize_country(c: ColumnOrName) -> Column:
    """Expand country codes; blank or NULL -> Unknown; other values pass through trimmed."""
    trimmed = F.trim(as_col(c))
    mapped = _decode(F.upper(trimmed), COUNTRY, default=trimmed)
    return F.when(as_col(c).isNull() | (trimmed == F.lit("")), F.lit(UNKNOWN)).otherwise(mapped)
