"""Edge cases of the column functions, evaluated in Spark on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.functions import (
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    extract_category_id,
    extract_product_number,
    has_leading_space,
    int_to_date,
    normalize_country,
    null_future_date,
    remove_separator,
    repair_price,
    repair_sales,
    source_precedence,
    strip_prefix,
    trim_spaces,
)

# (raw sales, quantity, raw price) -> (as written, consistent, price)
REPAIR_CASES = [
    ((20, 2, 10), (20, 20, 10)),
    ((None, 2, 10), (20, 20, 10)),
    ((-20, 2, 10), (20, 20, 10)),
    ((99, 2, 10), (20, 20, 10)),
    ((99, 1, 10), (99, 10, 10)),
    ((25, 2, None), (25, 25, 12)),
    ((20, 2, -10), (20, 20, 10)),
    ((99, 2, -10), (20, 20, 49)),
    ((None, 2, -10), (20, 20, None)),
    ((-25, 2, -10), (20, 20, -12)),
    ((20, 2, 0), (20, 20, 10)),
    ((20, 0, None), (20, 20, None)),
    ((20, None, 10), (20, 20, 10)),
    ((None, 2, None), (None, None, None)),
]


def test_sales_and_price_repair(spark):
    rows = [inp for inp, _ in REPAIR_CASES]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(
        repair_sales("s", "q", "p", "as_written").alias("a"),
        repair_sales("s", "q", "p", "consistent").alias("c"),
        repair_price("s", "q", "p").alias("price"),
    ).collect()
    assert [tuple(r) for r in out] == [exp for _, exp in REPAIR_CASES]


def test_unknown_rule_is_rejected():
    with pytest.raises(ValueError):
        repair_sales("s", "q", "p", "other")


def _one(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_crm_codes_ignore_trailing_but_not_leading_spaces(spark):
    assert _one(spark, decode_marital_status("v"), ["m", "M ", " M", "", None, "S", "X"]) == [
        "Married",
        "Married",
        "Unknown",
        "Unknown",
        "Unknown",
        "Single",
        "Unknown",
    ]
    assert _one(spark, decode_crm_gender("v"), ["Female", "f ", "M"]) == ["Unknown", "Female", "Male"]


def test_erp_gender_and_product_line(spark):
    assert _one(spark, decode_erp_gender("v"), [" female ", "MALE", "  ", None, "X", "f"]) == [
        "Female",
        "Male",
        "Unknown",
        "Unknown",
        "Unknown",
        "Female",
    ]
    assert _one(spark, decode_product_line("v"), [" r ", "S ", None, "t", ""]) == [
        "Road",
        "Other Sales",
        "Unknown",
        "Touring",
        "Unknown",
    ]


def test_country_normalisation(spark):
    assert _one(spark, normalize_country("v"), [" de ", "  ", None, " Peru ", "usa", "US"]) == [
        "Germany",
        "Unknown",
        "Unknown",
        "Peru",
        "United States",
        "United States",
    ]


def test_key_surgery(spark):
    assert _one(spark, extract_category_id("v"), ["AA-BB-CC-12", "AA", None]) == ["AA_BB", "AA", None]
    assert _one(spark, extract_product_number("v"), ["AA-BB-CC-12", "AA", None]) == ["CC-12", "", None]
    assert _one(spark, strip_prefix("v"), ["NASX1", "nasX1", "NASNAS1", "XNAS", None]) == [
        "X1",
        "X1",
        "NAS1",
        "XNAS",
        None,
    ]
    assert _one(spark, remove_separator("v"), ["CK-1-2", "x"]) == ["CK12", "x"]


def test_integer_dates(spark):
    got = _one(spark, int_to_date("v"), [20240229, 0, 5489, 2023011, None, 20230230, -2024010], "v int")
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None, None]


def test_future_dates(spark):
    as_of = dt.date(2026, 1, 1)
    got = _one(spark, null_future_date("v", as_of), [as_of, dt.date(2026, 1, 2), dt.date(1916, 2, 10)], "v date")
    assert got == [as_of, None, dt.date(1916, 2, 10)]


def test_spaces_are_only_u0020(spark):
    # Tabs and no-break spaces are data, not spaces.
    assert _one(spark, trim_spaces("v"), ["  a  ", "\ta\t", " a"]) == ["a", "\ta\t", " a"]
    assert _one(spark, has_leading_space("v"), [" a", "a ", "\ta", None]) == [True, False, False, None]


def test_source_precedence(spark):
    df = spark.createDataFrame([("Male", "Female"), ("Unknown", "Female"), ("Unknown", None), (None, "Male")], "p string, f string")
    assert [r[0] for r in df.select(source_precedence("p", "f")).collect()] == ["Male", "Female", "Unknown", "Male"]


def test_functions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1, 2, 3, "x")], "s int, q int, p int, v string")
    plan = df.select(repair_sales("s", "q", "p"), decode_product_line("v"), F.col("v"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
