"""Raw landed CSV files become numbered lines that parse like the landed-lines table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from strata.sources import extracts
from strata.sources.bronze import read_landed_files


def _write(path: str, lines: list[str], ending: str) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(ending.join(lines) + ending)


def test_files_become_numbered_lines(spark):
    folder = tempfile.mkdtemp(prefix="strata-landing-csv-")
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    # Made-up order lines, including odd ones: quotes, a blank line, a short line, text in a number.
    a = [header, "SO1,AB-1,11000,20260101,20260105,20260110,10,1,10", '"SO2,AB-2,11001,20260101,20260105,20260110,5,1,5"', "", "SO3,AB-3,x,1,2,3,4,5,6"]
    b = [header] + [f"SO{i},P-{i},{11000 + i},20260102,20260103,20260104,{i},1,{i}" for i in range(4000)] + ["SO9,P-9,1,2"]
    _write(os.path.join(folder, "a.csv"), a, "\r\n")
    _write(os.path.join(folder, "b.csv"), b, "\n")
    # Small splits so one file is read by several tasks.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_landed_files(spark, folder, "crm_sales_details").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(os.path.basename(r.file_name), []).append(r)
    for name, expected in (("a.csv", a), ("b.csv", b)):
        rows = sorted(by_file[name], key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == list(range(1, len(expected) + 1))
        ending = "\r" if name == "a.csv" else ""
        assert [r.line for r in rows] == [x + ending for x in expected]


def test_landed_files_feed_the_parser(spark):
    folder = tempfile.mkdtemp(prefix="strata-landing-csv-")
    header = "cid,cntry"
    _write(os.path.join(folder, "loc.csv"), [header, "CK-1,DE", "CK-2,", "CK-3,Peru,extra"], "\r\n")
    lines = read_landed_files(spark, folder, "erp_loc_a101")
    accepted = extracts.accepted_rows(lines, "erp_loc_a101").orderBy("line_no").collect()
    assert [(r.cid, r.cntry) for r in accepted] == [("CK-1", "DE"), ("CK-2", None)]
    rejects = extracts.extract_rejects(lines).collect()
    assert [(r.line_no, r.reason) for r in rejects] == [(4, "expected 2 fields")]
    assert lines.where(F.col("target_table") != "erp_loc_a101").count() == 0



def test_reject_limit_boundary(spark):
    good = "CK-1,DE"
    bad = "CK-1,DE,extra"

    def file(name: str, rejects: int, blanks: int = 0):
        body = [bad] * rejects + [good] * 5 + [""] * blanks
        return [(name, "erp_loc_a101", i + 1, line) for i, line in enumerate(["CID,CNTRY"] + body)]

    # Made-up location files around the limit of ten rejected lines.
    rows = file("ten.csv", 10) + file("eleven.csv", 11) + file("blank.csv", 0, blanks=2)
    lines = spark.createDataFrame(rows, "file_name string, target_table string, line_no bigint, line string").withColumn(
        "arrived_at", F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")
    )
    failed = {r.file_name: r for r in extracts.failed_extract_files(lines).collect()}
    assert set(failed) == {"eleven.csv"}
    assert (failed["eleven.csv"].data_lines, failed["eleven.csv"].rejected_lines) == (16, 11)
    loaded = {}
    for r in extracts.accepted_rows(lines, "erp_loc_a101").collect():
        loaded[r.file_name] = loaded.get(r.file_name, 0) + 1
    assert loaded == {"ten.csv": 5, "blank.csv": 5}
    rejects = extracts.extract_rejects(lines)
    assert rejects.where(F.col("file_name") == "blank.csv").count() == 2
    assert rejects.where(F.col("file_failed")).count() == 11
