"""Plans for large tables: what is shuffled, and what a task holds in memory before."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from strata.operators import joins
from strata.operators.materialize import materialize
from strata.plans import checks, reports
from strata.sources.tables import TableStore

FACT = "order_number string, product_key long, customer_key long, order_date date, shipping_date date, due_date date, sales_amount int, quantity int, price int"
DAY = dt.date(2024, 1, 5)


@pytest.fixture
def fact(spark):
    rows = [("a", 1, 1, 10, 1), ("a", 1, 1, 5, None), ("b", 1, 2, None, 2), (None, 1, 2, 1, 1), (None, 1, None, 1, 1), ("b", 2, None, None, None), ("c", 9, 8, 4, 1), ("c", None, 3, 4, 1)]
    return materialize(spark.createDataFrame([(o, p, c, DAY, DAY, DAY, s, q, s) for o, p, c, s, q in rows], FACT))


def steps_before_the_shuffle(df) -> str:
    """The plan of the first stage that reads the table."""
    return df._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]


def test_lines_are_counted_after_the_shuffle(spark, fact):
    raw = spark.createDataFrame([("a", "p", 1, 1, 1, 1, 1, 1, None)] * 3 + [("b", "p", 1, 1, 1, 1, 1, 1, 1)], "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt int, sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int")
    repeated = checks.check_repeated_sales_lines(raw)
    assert [(r.sls_ord_num, r.copies) for r in repeated.collect()] == [("a", 3)]
    assert "Aggregate" not in steps_before_the_shuffle(repeated)


def test_reports_tell_orders_apart_after_the_shuffle(spark, fact):
    products = spark.createDataFrame([(1, "n1", "one", "x"), (2, "n2", "two", "x")], "product_key long, product_number string, product_name string, category string")
    by_product = reports.report_products(fact, products)
    assert {r.product_key: (r.units, r.total_sales, r.orders, r.buyers) for r in by_product.collect()} == {1: (5, 17, 2, 2), 2: (None, None, 1, 0), 9: (1, 4, 1, 1)}
    monthly = reports.report_sales_monthly(fact)
    assert [tuple(r) for r in monthly.collect()] == [(dt.date(2024, 1, 1), 25, 7, 3, 4, 8)]
    assert "Aggregate" not in steps_before_the_shuffle(monthly)


def test_rows_are_not_shuffled_to_find_missing_keys(spark, fact, monkeypatch):
    monkeypatch.setattr(joins.is_small, "__defaults__", (3,))
    monkeypatch.setattr(joins.skew_safe_left_join, "__kwdefaults__", {"broadcast_rows": 3, "right_is_small": None})
    customers, products = spark.range(1, 6).toDF("customer_key"), spark.range(1, 6).toDF("product_key")
    found = checks.check_fact_integrity(fact, customers, products)
    got = sorted((r.order_number or "", r.product_key or 0, r.missing_product, r.missing_customer) for r in found.collect())
    assert got == [("", 1, False, True), ("b", 2, False, True), ("c", 0, True, False), ("c", 9, True, True)]
    assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_published_tables_are_stored_compactly(spark, tmp_path):
    written = TableStore(spark, str(tmp_path)).write(spark.range(5), "gold", "numbers", "run")
    files = list((tmp_path / "gold" / "numbers").rglob("*.parquet"))
    stored = [pq.ParquetFile(f).metadata for f in files]
    assert written.rows == 5 and {m.row_group(0).column(0).compression for m in stored if m.num_row_groups} == {"ZSTD"}
