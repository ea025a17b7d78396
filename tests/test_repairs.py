"""Small inputs worked out by hand: odd amounts and fields, merges by two writers, forecasts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from strata.functions import repair_sales
from strata.plans import analytics, checks, loads
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources import extracts
from strata.sources.tables import TableStore


def test_an_amount_beyond_int_becomes_null(spark):
    df = spark.createDataFrame([(None, 100_000, 50_000), (None, 2, -3), (5, 1, 5)], "sls_sales int, sls_quantity int, sls_price int")
    for rule in ("as_written", "consistent"):
        got = df.select(repair_sales("sls_sales", "sls_quantity", "sls_price", rule).alias("x"))
        assert got.schema["x"].dataType.simpleString() == "int" and [r.x for r in got.collect()] == [None, 6, 5]
    assert checks.check_sales_consistency(df).count() == 2


def test_carriage_returns_inside_fields_are_rejected(spark):
    """Made-up lines with a carriage return within an integer and a timestamp field."""
    rows = [
        ("f", "crm_sales_details", 2, "SO1,P1,11000\r,20250101,20250102,20250103,10,1,10\r"),
        ("f", "crm_sales_details", 3, "SO1,P1,11000,20250101,20250102,20250103,10,1,10\r"),
        ("g", "crm_prd_info", 2, "1,AA-BB-P1,name,5,M,2025-01-01 00:00:00\r,\r"),
    ]
    lines = spark.createDataFrame(rows, "file_name string, target_table string, line_no long, line string").withColumn("arrived_at", F.lit(dt.datetime(2026, 1, 2)).cast("timestamp_ntz"))
    assert sorted((r.file_name, r.line_no) for r in extracts.extract_rejects(lines).collect()) == [("f", 2), ("g", 2)]


def _customers(spark, *ids):
    schema = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"
    return spark.createDataFrame([(i, f"CK{i}", "A", "B", "M", "F", dt.date(2025, 1, 1)) for i in ids], schema)


def _customer_file(spark, name, i):
    rows = [(name, "crm_cust_info", 2, f"{i},CK{i},A,B,M,F,2026-01-01")]
    return spark.createDataFrame(rows, "file_name string, target_table string, line_no long, line string").withColumn("arrived_at", F.lit(dt.datetime(2026, 1, 2)).cast("timestamp_ntz"))


def test_two_writers_merge_customers_in_turn(spark):
    root = tempfile.mkdtemp(prefix="strata-writers-")
    one, two = TableStore(spark, root, "writer_one_"), TableStore(spark, root, "writer_two_")
    loads.initialise_customers(one, _customers(spark, 1), SNAPSHOT_RUN)
    for store, name, i in ((one, "a", 2), (two, "b", 3), (one, "c", 4), (two, "a", 2)):
        loads.upsert_customers(store, _customer_file(spark, name, i), SNAPSHOT_RUN)
    for store in (one, two):
        assert sorted(r.cst_id for r in store.read("silver", "crm_cust_info").collect()) == [1, 2, 3, 4]


def test_forecast_keeps_missing_and_stopped_categories(spark):
    months = [(y, m) for y in (2023, 2024) for m in range(1, 13)]
    rows = [("p1", dt.date(y, m, 5), 100 + 10 * k) for k, (y, m) in enumerate(months)]
    rows += [("unknown", dt.date(y, m, 5), 500) for y, m in months]
    rows += [("p2", dt.date(y, m, 5), 50) for y, m in months[:6]]
    sales = spark.createDataFrame(rows, "sls_prd_key string, sls_order_dt date, sls_sales int")
    products = spark.createDataFrame([("p1", "Growing"), ("p2", "Stopped")], "product_number string, category string")
    got = {(r.category, r.month): r for r in analytics.sales_forecast_monthly(sales, products).collect()}
    ahead = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    assert set(got) == {(c, m) for c in ("Growing", "Stopped", None) for m in ahead}
    assert [round(got["Growing", m].forecast_sales) for m in ahead] == [340, 350, 360]
    assert all(round(got[None, m].forecast_sales) == 500 for m in ahead)
    assert all(got["Stopped", m].trend_sales < 10 for m in ahead)
