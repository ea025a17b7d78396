"""The sales extract streams: whole results equal the batch rules, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from strata.plans.ingest import cleaned_sales_extracts, daily_totals
from strata.sources.bronze import read_table
from strata.streaming import sales_extracts


def _land(source_dir: str, landing: str, files: list[str]) -> None:
    """Lay out landed files as one Parquet file each, in arrival order (oldest first)."""
    table = pq.read_table(os.path.join(source_dir, "extract_lines.parquet"))
    for name in files:
        part = table.filter(pc.equal(table["file_name"], name))
        out = os.path.join(landing, f"{abs(hash(name)):020d}.parquet")
        pq.write_table(part, out)
        arrived = part["arrived_at"][0].as_py().timestamp()
        os.utime(out, (arrived, arrived))


def _files_in_arrival_order(source_dir: str) -> list[str]:
    table = pq.read_table(os.path.join(source_dir, "extract_lines.parquet"), columns=["file_name", "arrived_at"])
    first = {}
    for f, a in zip(table["file_name"].to_pylist(), table["arrived_at"].to_pylist()):
        first[f] = min(a, first.get(f, a))
    return sorted(first, key=lambda f: (first[f], f))


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_ingestion_matches_batch_over_batches_and_restarts(spark, small_dir):
    files = _files_in_arrival_order(small_dir)
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    out = tempfile.mkdtemp(prefix="strata-stream-out-")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="strata-stream-ckpt-"), "q")
    half = len(files) // 2
    _land(small_dir, landing, files[:half])
    sales_extracts.run_sales_ingestion(spark, landing, out, ckpt, max_files_per_trigger=10)
    # A restart with more files picks up only the new ones.
    _land(small_dir, landing, files[half:])
    got = sales_extracts.run_sales_ingestion(spark, landing, out, ckpt, max_files_per_trigger=10)
    # A restart with nothing new changes nothing.
    again = sales_extracts.run_sales_ingestion(spark, landing, out, ckpt, max_files_per_trigger=10)
    expected = cleaned_sales_extracts(read_table(spark, small_dir, "extract_lines")).drop("arrived_at")
    assert _rows(got) == _rows(expected)
    assert _rows(again) == _rows(expected)


def test_daily_totals_match_batch_totals(spark, small_dir):
    files = _files_in_arrival_order(small_dir)
    landing = tempfile.mkdtemp(prefix="strata-landing-")
    out = tempfile.mkdtemp(prefix="strata-totals-out-")
    ckpt = os.path.join(tempfile.mkdtemp(prefix="strata-totals-ckpt-"), "q")
    _land(small_dir, landing, files[: len(files) // 3])
    sales_extracts.run_daily_totals(spark, landing, out, ckpt, max_files_per_trigger=12)
    _land(small_dir, landing, files[len(files) // 3 :])
    got = sales_extracts.run_daily_totals(spark, landing, out, ckpt, max_files_per_trigger=12)
    expected = daily_totals(cleaned_sales_extracts(read_table(spark, small_dir, "extract_lines")))
    assert _rows(got) == _rows(expected)


def test_replayed_batch_is_not_counted_twice(spark, small_dir):
    lines = read_table(spark, small_dir, "extract_lines")
    out = tempfile.mkdtemp(prefix="strata-replay-")
    sales_extracts.ingest_batch(lines, 0, out)
    sales_extracts.ingest_batch(lines, 0, out)  # the same batch again after a failure
    sales_extracts.ingest_batch(lines, 1, out)  # the same files landing again later
    expected = cleaned_sales_extracts(lines).drop("arrived_at")
    assert _rows(sales_extracts.accepted_lines(spark, out)) == _rows(expected)


def test_lines_spread_over_many_files_and_batches(spark, small_dir):
    """A single file, a folder of parts and one part per batch give the rows of the batch parser."""
    lines = read_table(spark, small_dir, "extract_lines")
    folder = os.path.join(tempfile.mkdtemp(prefix="strata-parts-"), "extract_lines.parquet")
    lines.repartition(6, "line_no").write.parquet(folder)
    expected = _rows(cleaned_sales_extracts(lines).drop("arrived_at"))
    for source, per_batch in ((os.path.join(small_dir, "extract_lines.parquet"), None), (folder, None), (folder, 1)):
        out, ckpt = tempfile.mkdtemp(prefix="strata-parts-out-"), tempfile.mkdtemp(prefix="strata-parts-ckpt-")
        assert _rows(sales_extracts.run_sales_ingestion(spark, source, out, ckpt, max_files_per_trigger=per_batch)) == expected
    out, ckpt = tempfile.mkdtemp(prefix="strata-parts-out-"), tempfile.mkdtemp(prefix="strata-parts-ckpt-")
    totals = sales_extracts.run_daily_totals(spark, folder, out, ckpt, max_files_per_trigger=1)
    assert _rows(totals) == _rows(daily_totals(cleaned_sales_extracts(lines)))


def test_a_late_reject_takes_back_the_whole_file(spark):
    """Made-up sales lines: the eleventh bad one arrives in the second batch."""
    good = "SO1,P1,1,20250101,20250102,20250103,10,1,10"

    def batch(first, bad, fine):
        texts = ["bad"] * bad + [good] * fine
        rows = [("a.csv", "crm_sales_details", first + k, t) for k, t in enumerate(texts)]
        return spark.createDataFrame(rows, "file_name string, target_table string, line_no long, line string").selectExpr("*", "timestamp_ntz'2026-01-02 00:00:00' as arrived_at")

    out = tempfile.mkdtemp(prefix="strata-late-")
    sales_extracts.ingest_batch(batch(2, 10, 3), 0, out)
    assert sales_extracts.accepted_lines(spark, out).count() == 3
    sales_extracts.ingest_batch(batch(15, 1, 2), 1, out)
    assert sales_extracts.accepted_lines(spark, out).count() == 0
    assert sales_extracts.rejected_lines(spark, out).count() == 11
