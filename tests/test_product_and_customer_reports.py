"""Margins, lateness, age bands, country conflicts, resent files and load reports on rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators.materialize import scratch_path
from strata.plans import checks, ingest, loads, reports
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources.contracts import BRONZE, SILVER, require_layout
from strata.sources.tables import TableStore

DAY = dt.date


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_margin_uses_the_cost_of_the_order_date(spark):
    products = spark.createDataFrame(
        [(1, "P1", 10, DAY(2024, 1, 1)), (2, "p1 ", 20, DAY(2024, 6, 1)), (3, "P1", 30, DAY(2024, 6, 1)), (4, "P1", 99, None), (5, None, 7, DAY(2020, 1, 1))],
        "prd_id long, prd_key string, prd_cost int, prd_start_dt date",
    )
    sales = spark.createDataFrame(
        [
            ("P1", DAY(2023, 12, 31), 100, 1),
            ("P1", DAY(2024, 5, 31), 100, 2),
            ("p1", DAY(2024, 6, 1), 100, 2),
            ("P1 ", DAY(2024, 6, 1), None, 2),
            ("P1", None, 100, 1),
            (None, DAY(2024, 6, 1), 5, 1),
            ("P2", DAY(2024, 6, 1), 5, 1),
        ],
        "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int",
    )
    assert rows(reports.product_margin_yearly(sales, products)) == {
        ("P1", 2023, 1, 0, None, None, None),
        ("P1", 2024, 3, 2, 200, 80, 120),
        (None, 2024, 1, 0, None, None, None),
        ("P2", 2024, 1, 0, None, None, None),
    }


def test_lateness_counts_shipped_lines_only(spark):
    fact = spark.createDataFrame(
        [(1, DAY(2024, 1, 2), DAY(2024, 1, 1)), (1, DAY(2024, 1, 1), DAY(2024, 1, 1)), (1, None, DAY(2024, 1, 1)), (2, DAY(2024, 1, 1), None), (3, None, None), (None, DAY(2024, 1, 2), DAY(2024, 1, 1))],
        "product_key long, shipping_date date, due_date date",
    )
    dim = spark.createDataFrame([(1, "N1", "one"), (2, "N2", "two"), (3, "N3", "three")], "product_key long, product_number string, product_name string")
    assert rows(reports.late_shipments_by_product(fact, dim)) == {(1, "N1", "one", 2, 1, 0.5), (2, "N2", "two", 1, 0, 0.0)}


def test_age_is_counted_in_completed_years(spark):
    dim = spark.createDataFrame([(1, DAY(1986, 1, 1)), (2, DAY(1986, 1, 2)), (3, None)], "customer_key long, birthdate date")
    fact = spark.createDataFrame([(1, "a", 5), (1, "a", None), (2, "b", 7), (3, None, None), (None, "c", 9)], "customer_key long, order_number string, sales_amount int")
    assert rows(reports.sales_by_customer_age_band(fact, dim, DAY(2026, 1, 1))) == {(40, 1, 1, 5), (30, 1, 1, 7), (None, 1, 0, None)}


def test_only_different_countries_are_a_conflict(spark):
    locations = spark.createDataFrame([("C1", "France"), ("c1 ", "Unknown"), ("C1", "France"), ("C2", "Spain"), ("C2", "Spain"), (None, "Spain"), (None, "Italy")], "cid string, cntry string")
    assert rows(checks.customer_country_conflicts(locations)) == {("C1", "France", 2), ("C1", "Unknown", 1)}


def test_customer_changes_list_values_that_differ(spark):
    schema = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    same = ("A", "B", "Single", "Female", DAY(2025, 1, 1))
    before = spark.createDataFrame([(1, "K1", *same), (None, "K0", *same), (3, "K3", *same)], schema)
    after = spark.createDataFrame([(1, "K1", "a", "B", "Single", "Female", DAY(2025, 1, 2)), (None, None, *same), (3, "K3", *same), (4, "K4", None, None, None, None, None)], schema)
    assert rows(checks.customer_changes(before, after)) == {
        (1, "cst_firstname", False, "A", "a"),
        (1, "cst_create_date", False, "2025-01-01", "2025-01-02"),
        (None, "cst_key", False, "K0", None),
        (4, "cst_key", True, None, "K4"),
    }


def test_resent_files_name_the_first_one(spark):
    """Made-up landed lines."""
    files = {"b.csv": (2, ["h", "x"]), "a.csv": (2, ["h", "x"]), "late.csv": (3, ["h", "x"]), "other.csv": (4, ["h", "X"]), "more.csv": (5, ["h", "x", "x"])}
    lines = [(f, "t", k, line, dt.datetime(2026, 1, day)) for f, (day, text) in files.items() for k, line in enumerate(text, 1)]
    table = spark.createDataFrame(lines, "file_name string, target_table string, line_no long, line string, arrived_at timestamp_ntz")
    found = ingest.resent_extract_files(table).select("file_name", F.day("arrived_at"), "original_file", "lines")
    assert rows(found) == {("b.csv", 2, "a.csv", 2), ("late.csv", 3, "a.csv", 2)}


def test_load_report_of_a_good_and_a_failed_run(spark):
    store = TableStore(spark, scratch_path(spark, "report-store"), "report_test_")
    empty = {t: spark.createDataFrame([], schema) for t, schema in BRONZE.items()}
    loads.load_silver(store, empty.__getitem__, SNAPSHOT_RUN, "good")
    found = loads.load_report(store, "good").collect()
    assert sorted(r.level for r in found) == ["layer", *["source"] * 2, *["table"] * 6]
    assert all(r.status == "succeeded" and r.rows_written == 0 and r.seconds >= 0 and r.error_message is None for r in found)

    with pytest.raises(Exception):
        loads.load_silver(store, lambda t: empty[t].select(F.lit(1).alias("other")), SNAPSHOT_RUN, "bad")
    [failed] = loads.load_report(store, "bad").collect()
    assert (failed.layer, failed.level, failed.table_name, failed.status) == ("silver", "layer", None, "failed")
    assert "UNRESOLVED_COLUMN" in failed.error_code and failed.error_state == "42703" and failed.error_message


def test_layouts_are_enforced(spark):
    schema = SILVER["erp_loc_a101"]
    good = spark.createDataFrame([("x" * 51, "y" * 50 + "  ", None), (None, None, None)], schema)
    assert rows(checks.published_layout(good, schema, "silver", "t")) == {
        ("silver", "t", "cid", 1, "string", 1),
        ("silver", "t", "cntry", 2, "string", 0),
        ("silver", "t", "dwh_create_date", 3, "timestamp_ntz", 0),
    }
    for wrong in (good.select("cntry", "cid", "dwh_create_date"), good.drop("cid"), good.withColumn("cid", F.lit(1))):
        with pytest.raises(ValueError):
            require_layout(wrong, schema, "t")
