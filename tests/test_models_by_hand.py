"""Silver, gold and sales checks on small made-up tables, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import checks, gold, silver
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources.contracts import BRONZE

STAMP = SNAPSHOT_RUN.load_ts
D = dt.date


def table(spark, name, *rows):
    return spark.createDataFrame(rows, BRONZE[name])


def rows_of(df, order=repr):
    return sorted((tuple(r) for r in df.collect()), key=order)


@pytest.fixture(scope="module")
def customers(spark):
    old, new = D(2024, 1, 1), D(2025, 1, 1)
    return silver.silver_customers(
        table(
            spark,
            "crm_cust_info",
            (1, "CK1", " Ann ", "\tLee", "m ", "f", old),
            (1, "CK1", "Anna", "Lee", "S", " F", new),
            (1, "CK1", "Undated", "Lee", "S", "F", None),
            (2, "CK2 ", "Bo", None, None, "X", new),
            (2, "CK2 ", "Bob", None, "M", "M", new),
            (3, "CK3", "Cy", "Ray", "s", "m", None),
            (None, "CK8", "No", "Id", "M", "M", old),
            (None, "CK9", "No", "Id", "M", "M", new),
        ),
        SNAPSHOT_RUN,
    )


def test_customers_keep_the_newest_row(customers):
    # Of two rows with one date the first name decides; a code with a leading space is unknown.
    assert rows_of(customers) == sorted(
        [
            (1, "CK1", "Anna", "Lee", "Single", "Unknown", D(2025, 1, 1), STAMP),
            (2, "CK2 ", "Bo", None, "Unknown", "Unknown", D(2025, 1, 1), STAMP),
            (3, "CK3", "Cy", "Ray", "Single", "Male", None, STAMP),
            (None, "CK9", "No", "Id", "Married", "Male", D(2025, 1, 1), STAMP),
        ],
        key=repr,
    )


@pytest.fixture(scope="module")
def products(spark):
    at = dt.datetime
    return silver.silver_products(
        table(
            spark,
            "crm_prd_info",
            (10, "AC-HE-P-1", "Helmet", None, " s ", at(2020, 1, 1), at(1999, 1, 1)),
            (11, "AC-HE-P-1", "Helmet", 12, "S", at(2021, 7, 1, 13, 30), None),
            (12, "BI-RO-P-2", "Bike", 5, "X", at(2021, 1, 1), None),
            (13, "BI-RO-P-2", "Bike", 6, "r", at(2021, 1, 1), None),
            (14, "BI-R", None, -4, None, None, None),
        ),
        SNAPSHOT_RUN,
    )


def test_product_versions_end_the_day_before_the_next(products):
    assert rows_of(products) == [
        (10, "AC_HE", "P-1", "Helmet", 0, "Other Sales", D(2020, 1, 1), D(2021, 6, 30), STAMP),
        (11, "AC_HE", "P-1", "Helmet", 12, "Other Sales", D(2021, 7, 1), None, STAMP),
        (12, "BI_RO", "P-2", "Bike", 5, "Unknown", D(2021, 1, 1), D(2020, 12, 31), STAMP),
        (13, "BI_RO", "P-2", "Bike", 6, "Road", D(2021, 1, 1), None, STAMP),
        (14, "BI_R", "", None, -4, "Unknown", None, None, STAMP),
    ]


@pytest.fixture(scope="module")
def demographics(spark):
    return silver.silver_demographics(
        table(
            spark,
            "erp_cust_az12",
            ("NASCK1", D(1980, 5, 5), " female"),
            ("nasck2", D(2026, 1, 2), "M"),
            ("ck2", D(1920, 1, 1), ""),
            ("CK7", D(2026, 1, 1), None),
            (None, None, "F"),
        ),
        SNAPSHOT_RUN,
    )


@pytest.fixture(scope="module")
def locations(spark):
    rows = [("CK-1", " DE "), ("CK-2 ", "usa"), ("C-K-2", "  "), ("CK-7", "Norway"), (None, None)]
    return silver.silver_locations(table(spark, "erp_loc_a101", *rows), SNAPSHOT_RUN)


def test_erp_tables_are_aligned_with_the_crm(demographics, locations):
    assert rows_of(demographics.drop("dwh_create_date")) == sorted(
        [("CK1", D(1980, 5, 5), "Female"), ("ck2", None, "Male"), ("ck2", D(1920, 1, 1), "Unknown"), ("CK7", D(2026, 1, 1), "Unknown"), (None, None, "Female")], key=repr
    )
    assert rows_of(locations.drop("dwh_create_date")) == sorted(
        [("CK1", "Germany"), ("CK2 ", "United States"), ("CK2", "Unknown"), ("CK7", "Norway"), (None, "Unknown")], key=repr
    )


@pytest.fixture(scope="module")
def customer_dimension(customers, demographics, locations):
    return gold.dim_customers(customers, demographics, locations)


@pytest.fixture(scope="module")
def product_dimension(spark, products):
    raw = table(spark, "erp_px_cat_g1v2", ("AC_HE ", "Accessories", "Helmets", "Yes"), ("BI_RO", "Bikes", "Road", "No"), ("XX_YY", "Unused", None, None))
    return gold.dim_products(products, silver.silver_categories(raw, SNAPSHOT_RUN))


def test_customer_dimension_multiplies_repeated_erp_ids(customer_dimension):
    new = D(2025, 1, 1)
    two = (2, "CK2 ", "Bo", None)
    assert rows_of(customer_dimension, lambda r: r[0]) == [
        (1, None, "CK9", "No", "Id", None, "Married", "Male", None, new),
        (2, 1, "CK1", "Anna", "Lee", "Germany", "Single", "Female", D(1980, 5, 5), new),
        (3, *two, "United States", "Unknown", "Male", None, new),
        (4, *two, "United States", "Unknown", "Unknown", D(1920, 1, 1), new),
        (5, *two, "Unknown", "Unknown", "Male", None, new),
        (6, *two, "Unknown", "Unknown", "Unknown", D(1920, 1, 1), new),
        (7, 3, "CK3", "Cy", "Ray", None, "Single", "Male", None, None),
    ]


def test_product_dimension_has_current_versions_only(product_dimension):
    assert rows_of(product_dimension, lambda r: r[0]) == [
        (1, 14, "", None, "BI_R", None, None, None, -4, "Unknown", None),
        (2, 13, "P-2", "Bike", "BI_RO", "Bikes", "Road", "No", 6, "Road", D(2021, 1, 1)),
        (3, 11, "P-1", "Helmet", "AC_HE", "Accessories", "Helmets", "Yes", 12, "Other Sales", D(2021, 7, 1)),
    ]


@pytest.fixture(scope="module")
def raw_sales(spark):
    return table(
        spark,
        "crm_sales_details",
        ("SO1", "p-1 ", 1, 20250101, 20250103, 20250110, 20, 2, 10),
        ("SO2", "P-2", 2, 20250230, 0, 2025, None, 3, -5),
        ("SO3", "P-9", 99, 20250105, 20250104, 20250110, 7, 1, 5),
        ("SO4", None, None, 20250111, 20250112, 20250110, 8, 2, 0),
        ("SO5", "P-1", 3, None, None, 20500102, -8, None, None),
        ("SO6", "P-1", 3, 20250101, None, 19000101, 9, 2, 4),
        ("SO6", "P-1", 3, 20250101, None, None, 9, 2, 4),
    )


@pytest.fixture(scope="module")
def sales(raw_sales):
    return silver.silver_sales(raw_sales, SNAPSHOT_RUN)


def test_fact_keeps_every_line(sales, product_dimension, customer_dimension):
    # Customer 2 has four dimension rows, so the line is there four times.
    expected = [
        ("SO1", 3, 2, D(2025, 1, 1), D(2025, 1, 3), D(2025, 1, 10), 20, 2, 10),
        *[("SO2", 2, key, None, None, None, 15, 3, None) for key in (3, 4, 5, 6)],
        ("SO3", None, None, D(2025, 1, 5), D(2025, 1, 4), D(2025, 1, 10), 7, 1, 5),
        ("SO4", None, None, D(2025, 1, 11), D(2025, 1, 12), D(2025, 1, 10), 8, 2, 4),
        ("SO5", 3, 7, None, None, D(2050, 1, 2), None, None, None),
        ("SO6", 3, 7, D(2025, 1, 1), None, D(1900, 1, 1), 8, 2, 4),
        ("SO6", 3, 7, D(2025, 1, 1), None, None, 8, 2, 4),
    ]
    assert rows_of(gold.fact_sales(sales, product_dimension, customer_dimension)) == sorted(expected, key=repr)


def test_raw_due_dates_outside_the_range(raw_sales):
    # 2050-01-02 is a day too late, 2025 has four digits, and 1900-01-01 is still allowed.
    assert rows_of(checks.check_raw_due_date(raw_sales)) == [(2025,), (20500102,)]


def test_raw_due_dates_of_zero_show_as_null(spark):
    line = lambda due: ("SO1", "P-1", 1, 20250101, 20250101, due, 1, 1, 1)
    found = checks.check_raw_due_date(table(spark, "crm_sales_details", *map(line, (0, 0, -5, 20500101, 20250230, None, 123456789))))
    assert rows_of(found) == sorted([(None,), (None,), (-5,), (123456789,)], key=repr)


def test_sales_ordered_after_shipping_or_due(sales):
    # One of the two lines of SO6 was due in 1900; the other has no dates to compare.
    found = checks.check_sales_date_order(sales).select("sls_ord_num", "sls_order_dt")
    assert rows_of(found) == [("SO3", D(2025, 1, 5)), ("SO4", D(2025, 1, 11)), ("SO6", D(2025, 1, 1))]


def test_birth_dates_out_of_range(spark):
    days = [D(1923, 12, 31), D(1923, 12, 31), D(1924, 1, 1), D(2026, 1, 1), D(2026, 1, 2), None]
    people = spark.createDataFrame([(d,) for d in days], "bdate date")
    assert rows_of(checks.check_birthdate_range(people, D(2026, 1, 1))) == [(D(1923, 12, 31),), (D(2026, 1, 2),)]


def test_lines_where_the_amount_rules_differ(raw_sales, spark):
    # One unit at 5 sold for 7: only the corrected rule looks at the amount.
    more = table(spark, "crm_sales_details", ("SO7", "P-1", 1, 0, 0, 0, 10, 2, 5), ("SO8", "P-1", 1, 0, 0, 0, 6, 1, -6), ("SO9", "P-1", 1, 0, 0, 0, 5, 2, 0))
    assert rows_of(checks.sales_rule_differences(raw_sales.unionByName(more))) == [("SO3", "P-9", 7, 1, 5, 7, 5)]
