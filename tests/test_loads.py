"""Loads: reruns never duplicate, failures keep published tables, runs resume, merges are idempotent."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import loads
from strata.plans.settings import SNAPSHOT_RUN
from strata.sources import extracts
from strata.sources.bronze import read_bronze, read_table
from strata.sources.contracts import BRONZE_TABLES
from strata.sources.tables import TableStore


def _store(spark) -> TableStore:
    root = tempfile.mkdtemp(prefix="strata-store-")
    # A catalog prefix per store keeps the views of different tests apart.
    return TableStore(spark, root, catalog_prefix="s" + root.rsplit("-", 1)[-1].lower() + "_")


def _given(spark, d):
    return {t: read_bronze(spark, d, t) for t in BRONZE_TABLES}


def test_bronze_reload_does_not_duplicate(spark, small_dir):
    store = _store(spark)
    lines = read_table(spark, small_dir, "extract_lines")
    first = {r.target_table: r for r in loads.load_bronze(store, _given(spark, small_dir), lines).collect()}
    second = {r.target_table: r for r in loads.load_bronze(store, _given(spark, small_dir), lines).collect()}
    for t in BRONZE_TABLES:
        given = read_bronze(spark, small_dir, t).count()
        assert first[t].rows_written == second[t].rows_written == given + first[t].lines_loaded
        assert store.read("bronze", t).count() == first[t].rows_written
    sales = first["crm_sales_details"]
    assert sales.lines_loaded == extracts.parse_sales_extracts(lines).count()
    assert sales.lines_rejected == extracts.extract_rejects(lines).where(F.col("target_table") == "crm_sales_details").count()
    assert store.read("quarantine", "extract_rejects").count() == extracts.extract_rejects(lines).count()
    logged = store.load_log().where(F.col("layer") == "bronze").count()
    assert logged == 2 * len(BRONZE_TABLES)


def test_failed_silver_load_keeps_previous_tables(spark, small_dir):
    store = _store(spark)
    loads.load_silver(store, lambda t: read_bronze(spark, small_dir, t), SNAPSHOT_RUN)
    before = {t: store.current_path("silver", t) for t in BRONZE_TABLES}

    def broken(t):
        df = read_bronze(spark, small_dir, t)
        if t == "erp_loc_a101":
            # A made-up failure in the middle of the load.
            return df.withColumn("cid", F.raise_error(F.lit("extract unreadable")))
        return df

    with pytest.raises(Exception):
        loads.load_silver(store, broken, SNAPSHOT_RUN)
    after = {t: store.current_path("silver", t) for t in BRONZE_TABLES}
    assert after == before
    assert store.read("silver", "crm_cust_info").count() > 0
    assert store.load_log().where(F.col("status") == "failed").count() == 1


def test_refresh_resumes_after_a_stop(spark, small_dir):
    lines = read_table(spark, small_dir, "extract_lines")
    store = _store(spark)
    stopped = loads.refresh_warehouse(store, _given(spark, small_dir), lines, SNAPSHOT_RUN, "run-1", stop_after="silver")
    assert stopped is None
    bronze_paths = {t: store.current_path("bronze", t) for t in BRONZE_TABLES}
    with pytest.raises(LookupError):
        store.read("gold", "fact_sales")
    fact = loads.refresh_warehouse(store, _given(spark, small_dir), lines, SNAPSHOT_RUN, "run-1")
    # Bronze was not reloaded on resume.
    assert {t: store.current_path("bronze", t) for t in BRONZE_TABLES} == bronze_paths
    again = loads.refresh_warehouse(store, _given(spark, small_dir), lines, SNAPSHOT_RUN, "run-1")

    fresh = _store(spark)
    direct = loads.refresh_warehouse(fresh, _given(spark, small_dir), lines, SNAPSHOT_RUN, "run-2")
    assert _canon(fact) == _canon(direct) == _canon(again)
    checks = store.read_rows("_check_results", "check_name string, result_rows bigint, passed boolean, run_id string")
    assert checks.count() == 21


def _canon(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_publish_gold_fact_uses_published_keys(spark, small_dir):
    store = _store(spark)
    loads.load_silver(store, lambda t: read_bronze(spark, small_dir, t), SNAPSHOT_RUN)
    summary = {r.model: r for r in loads.publish_gold(store, lambda t: store.read("silver", t)).collect()}
    fact, dim_p, dim_c = (store.read("gold", m) for m in ("fact_sales", "dim_products", "dim_customers"))
    assert summary["fact_sales"].row_count == fact.count()
    assert summary["dim_products"].null_keys == 0
    missing = fact.where(F.col("product_key").isNull() | F.col("customer_key").isNull()).count()
    assert summary["fact_sales"].null_keys == missing
    # Every non-NULL key in the fact names a published dimension row.
    assert fact.join(dim_p, "product_key", "left_anti").where(F.col("product_key").isNotNull()).count() == 0
    assert fact.join(dim_c, "customer_key", "left_anti").where(F.col("customer_key").isNotNull()).count() == 0
    assert spark.sql(f"SELECT count(*) FROM {store.catalog_prefix}gold.fact_sales").first()[0] == fact.count()


def _no_stamp(df):
    return sorted(tuple(str(v) for v in r) for r in df.drop("dwh_create_date").collect())


def test_customer_merge_is_idempotent_and_order_free(spark, small_dir):
    lines = read_table(spark, small_dir, "extract_lines").where(F.col("target_table") == "crm_cust_info")
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2 :]
    crm = read_bronze(spark, small_dir, "crm_cust_info")

    a = _store(spark)
    loads.initialise_customers(a, crm, SNAPSHOT_RUN)
    loads.upsert_customers(a, lines.where(F.col("file_name").isin(first)), SNAPSHOT_RUN)
    loads.upsert_customers(a, lines.where(F.col("file_name").isin(second)), SNAPSHOT_RUN)
    once = _no_stamp(a.read("silver", "crm_cust_info"))
    loads.upsert_customers(a, lines, SNAPSHOT_RUN)
    assert _no_stamp(a.read("silver", "crm_cust_info")) == once

    b = _store(spark)
    loads.initialise_customers(b, crm, SNAPSHOT_RUN)
    loads.upsert_customers(b, lines.where(F.col("file_name").isin(second)), SNAPSHOT_RUN)
    loads.upsert_customers(b, lines.where(F.col("file_name").isin(first)), SNAPSHOT_RUN)
    assert _no_stamp(b.read("silver", "crm_cust_info")) == once

    # The merge equals cleaning the union of the full extract and every accepted landed line.
    landed = extracts.accepted_rows(lines, "crm_cust_info").drop("file_name", "line_no", "arrived_at")
    from strata.plans.silver import silver_customers

    assert _no_stamp(silver_customers(crm.unionByName(landed), SNAPSHOT_RUN)) == once


def test_bronze_load_from_raw_landing_folders(spark, small_dir):
    import datetime as dt
    import os

    store = _store(spark)
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    folders = {t: os.path.join(landing, t) for t in ("erp_loc_a101", "erp_px_cat_g1v2")}
    for folder in folders.values():
        os.makedirs(folder)
    # Made-up drops: one good location file and a category file with one bad line.
    with open(os.path.join(folders["erp_loc_a101"], "loc.csv"), "w", newline="") as f:
        f.write("CID,CNTRY\r\nCK-1,DE\r\nCK-2,\r\n")
    with open(os.path.join(folders["erp_px_cat_g1v2"], "cat.csv"), "w", newline="") as f:
        f.write("ID,CAT,SUBCAT,MAINTENANCE\nAA_BB,Bikes,Road,Yes\nCC_DD,Lights\n")
    when = dt.datetime(2026, 2, 1, 6, 0, 0)
    summary = {r.target_table: r for r in loads.load_bronze_at(store, _given(spark, small_dir), folders, when).collect()}
    assert summary["erp_loc_a101"].lines_loaded == 2 and summary["erp_loc_a101"].files_loaded == 1
    assert summary["erp_px_cat_g1v2"].lines_loaded == 1 and summary["erp_px_cat_g1v2"].lines_rejected == 1
    assert summary["crm_sales_details"].lines_loaded == 0
    given_locations = read_bronze(spark, small_dir, "erp_loc_a101").count()
    assert store.read("bronze", "erp_loc_a101").count() == given_locations + 2
    stamps = {r.logged_at for r in store.load_log().where(F.col("layer") == "bronze").collect()}
    assert stamps == {when}
