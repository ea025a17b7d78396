"""Warehouse loads: bronze from landed files, silver, gold, checks and the end-to-end refresh.

Every step writes new table versions and publishes them together only when all
of them are complete, so a failure leaves the previous tables readable and the
error is raised after being logged.  Counts come from the footers of the files
written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.history import keep_latest
from strata.operators.joins import rows_matching, rows_not_matching
from strata.plans import checks, gold, reports, silver
from strata.plans.settings import RunSettings
from strata.sources import extracts
from strata.sources.bronze import landed_lines_at
from strata.sources.contracts import BRONZE_TABLES, GOLD, SILVER, require_layout
from strata.sources.tables import Superseded, TableStore, Written, new_run_id

SUMMARY_SCHEMA = "target_table string, files_loaded bigint, files_failed bigint, lines_loaded bigint, lines_rejected bigint, rows_written bigint"


def _error_class(exc: Exception) -> str:
    """Spark's error class where there is one, else the exception's type."""
    condition = getattr(exc, "getCondition", None)
    return (condition() if condition else None) or type(exc).__name__


def _log_failure(store: TableStore, run_id: str, layer: str, exc: Exception) -> None:
    state = getattr(exc, "getSqlState", None)
    store.append_log([(run_id, layer, None, None, None, None, "failed", str(exc), _error_class(exc), state() if state else None)])


def load_report(store: TableStore, run_id: str) -> DataFrame:
    """Rows and seconds of a run per table, source system and layer, with the error of a failed layer.

    The source system is the start of a table's name.  A layer that failed has
    published nothing and has one row, which describes the error.
    """
    log = store.load_log().where(F.col("run_id") == run_id).withColumn("source_system", F.split_part("table_name", F.lit("_"), F.lit(1)))
    level = F.when(F.grouping("source_system") == 1, "layer").when(F.grouping("table_name") == 1, "source").otherwise("table")
    return (
        log.rollup("layer", "source_system", "table_name")
        .agg(
            level.alias("level"),
            F.grouping("layer").alias("_all"),
            F.sum("rows_written").alias("rows_written"),
            F.round(F.sum("seconds")).cast("bigint").alias("seconds"),
            F.when(F.bool_or(F.col("status") == "failed"), "failed").otherwise("succeeded").alias("status"),
            F.max("message").alias("error_message"),
            F.max("error_class").alias("error_code"),
            F.max("error_state").alias("error_state"),
        )
        .where((F.col("_all") == 0) & ((F.col("level") == "layer") | F.col("source_system").isNotNull()))
        .select("layer", "level", "source_system", "table_name", "rows_written", "seconds", "status", "error_message", "error_code", "error_state")
    )


# Bronze -------------------------------------------------------------------------------------


def load_bronze(
    store: TableStore,
    given: dict[str, DataFrame],
    lines: DataFrame,
    run_id: str | None = None,
    load_time: dt.datetime | None = None,
) -> DataFrame:
    """Rewrite each bronze table as its given rows plus every loaded landed line.

    Rejected lines go to the ``quarantine/extract_rejects`` table with file, line
    number and reason; files with too many rejects load nothing.  Returns one row
    per bronze table with file and line counts.
    """
    spark = store.spark
    run_id = run_id or new_run_id()
    try:
        # Parse every line once; each table's rows and the quarantine derive from this.
        checked, summary = extracts.check_lines(lines)
        files = extracts.all_files(lines, summary)
        per_table = {
            r["target_table"]: r
            for r in files.groupBy("target_table")
            .agg(
                F.count_if(~F.col("file_failed")).alias("files_loaded"),
                F.count_if(F.col("file_failed")).alias("files_failed"),
                F.sum("rejected_lines").alias("lines_rejected"),
            )
            .collect()
        }
        written: list[Written] = []
        log_rows = []
        report = []
        for table in BRONZE_TABLES:
            landed = extracts.accepted_from(checked, summary, table).drop("file_name", "line_no", "arrived_at")
            w = store.write(given[table].unionByName(landed), "bronze", table, run_id)
            written.append(w)
            loaded = w.rows - given[table].count()
            stats = per_table.get(table)
            report.append(
                (
                    table,
                    int(stats["files_loaded"]) if stats else 0,
                    int(stats["files_failed"]) if stats else 0,
                    loaded,
                    int(stats["lines_rejected"] or 0) if stats else 0,
                    w.rows,
                )
            )
            log_rows.append((run_id, "bronze", table, w.rows, w.rows, w.seconds, "ok", None))
        rejects = extracts.rejects_from(checked, summary).withColumn("run_id", F.lit(run_id))
        written.append(store.write(rejects, "quarantine", "extract_rejects", run_id))
        store.publish(written, run_id)
        store.append_log(log_rows, load_time)
    except Exception as exc:
        _log_failure(store, run_id, "bronze", exc)
        raise
    return spark.createDataFrame(report, SUMMARY_SCHEMA)


def load_bronze_at(
    store: TableStore,
    given: dict[str, DataFrame],
    landing: str | dict[str, str],
    load_time: dt.datetime | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """``load_bronze`` from a landing location (see ``landed_lines_at``), logged at ``load_time``."""
    return load_bronze(store, given, landed_lines_at(store.spark, landing), run_id, load_time)


# Silver -------------------------------------------------------------------------------------


def load_silver(
    store: TableStore,
    bronze: Callable[[str], DataFrame],
    settings: RunSettings,
    run_id: str | None = None,
) -> DataFrame:
    """Clean the six bronze tables into six silver tables (same names), stamped with the load time."""
    spark = store.spark
    run_id = run_id or new_run_id()
    try:
        written, log_rows, summary = [], [], []
        for table, model in silver.SILVER_MODELS.items():
            source = bronze(table)
            w = store.write(require_layout(model(source, settings), SILVER[table], table), "silver", table, run_id)
            written.append(w)
            rows_read = source.count()
            summary.append((table, rows_read, w.rows))
            log_rows.append((run_id, "silver", table, rows_read, w.rows, w.seconds, "ok", None))
        store.publish(written, run_id)
        store.append_log(log_rows)
    except Exception as exc:
        _log_failure(store, run_id, "silver", exc)
        raise
    return spark.createDataFrame(summary, "table_name string, rows_read bigint, rows_written bigint")


# Gold ---------------------------------------------------------------------------------------


def publish_gold(store: TableStore, silver_table: Callable[[str], DataFrame], run_id: str | None = None) -> DataFrame:
    """Build and publish both dimensions and the fact from one silver snapshot.

    The dimensions are saved first and the fact is built from the saved
    versions, so its surrogate keys are exactly those published beside it.  The
    three models are published together.
    """
    spark = store.spark
    run_id = run_id or new_run_id()
    try:
        dim_c = gold.dim_customers(
            silver_table("crm_cust_info"), silver_table("erp_cust_az12"), silver_table("erp_loc_a101")
        )
        dim_p = gold.dim_products(silver_table("crm_prd_info"), silver_table("erp_px_cat_g1v2"))
        wc = store.write(require_layout(dim_c, GOLD["dim_customers"], "dim_customers"), "gold", "dim_customers", run_id)
        wp = store.write(require_layout(dim_p, GOLD["dim_products"], "dim_products"), "gold", "dim_products", run_id)
        saved_c, saved_p = spark.read.parquet(wc.path), spark.read.parquet(wp.path)
        fact = gold.fact_sales(silver_table("crm_sales_details"), saved_p, saved_c)
        wf = store.write(require_layout(fact, GOLD["fact_sales"], "fact_sales"), "gold", "fact_sales", run_id)
        null_keys = spark.read.parquet(wf.path).where("product_key is null or customer_key is null").count()
        store.publish([wc, wp, wf], run_id)
        store.append_log(
            [(run_id, "gold", w.table, None, w.rows, w.seconds, "ok", None) for w in (wc, wp, wf)]
        )
    except Exception as exc:
        _log_failure(store, run_id, "gold", exc)
        raise
    rows = [("dim_customers", wc.rows, 0), ("dim_products", wp.rows, 0), ("fact_sales", wf.rows, null_keys)]
    return spark.createDataFrame(rows, "model string, row_count bigint, null_keys bigint")


def publish_reports(store: TableStore, gold_table: Callable[[str], DataFrame], run_id: str | None = None) -> DataFrame:
    """Build the customer, product and monthly reports from one gold snapshot and publish them together.

    Each replaces its previous version, which stays readable until all three are written.
    """
    run_id = run_id or new_run_id()
    try:
        fact = gold_table("fact_sales")
        built = {
            "report_customers": reports.report_customers(fact, gold_table("dim_customers")),
            "report_products": reports.report_products(fact, gold_table("dim_products")),
            "report_sales_monthly": reports.report_sales_monthly(fact),
        }
        written = [store.write(df, "reports", name, run_id) for name, df in built.items()]
        totals = [store.spark.read.parquet(w.path).agg(F.sum("total_sales")).first()[0] for w in written]
        store.publish(written, run_id)
        store.append_log([(run_id, "reports", w.table, None, w.rows, w.seconds, "ok", None) for w in written])
    except Exception as exc:
        _log_failure(store, run_id, "reports", exc)
        raise
    rows = [(w.table, w.rows, total) for w, total in zip(written, totals, strict=True)]
    return store.spark.createDataFrame(rows, "report_name string, row_count bigint, total_sales bigint")


# Checks -------------------------------------------------------------------------------------

PROFILES = ("profile_marital_status", "profile_product_line", "profile_gender", "profile_country", "profile_maintenance")


def silver_check_frames(silver_table: Callable[[str], DataFrame], bronze_sales: DataFrame, settings: RunSettings) -> dict[str, DataFrame]:
    customers, products = silver_table("crm_cust_info"), silver_table("crm_prd_info")
    sales, demo = silver_table("crm_sales_details"), silver_table("erp_cust_az12")
    locs, cats = silver_table("erp_loc_a101"), silver_table("erp_px_cat_g1v2")
    return {
        "check_customer_pk": checks.check_customer_pk(customers),
        "check_customer_key_spaces": checks.check_customer_key_spaces(customers),
        "profile_marital_status": checks.profile_marital_status(customers),
        "check_product_pk": checks.check_product_pk(products),
        "check_product_name_spaces": checks.check_product_name_spaces(products),
        "check_product_cost": checks.check_product_cost(products),
        "profile_product_line": checks.profile_product_line(products),
        "check_product_date_order": checks.check_product_date_order(products),
        "check_raw_due_date": checks.check_raw_due_date(bronze_sales),
        "check_sales_date_order": checks.check_sales_date_order(sales),
        "check_sales_consistency": checks.check_sales_consistency(sales),
        "check_birthdate_range": checks.check_birthdate_range(demo, settings.as_of),
        "profile_gender": checks.profile_gender(demo),
        "profile_country": checks.profile_country(locs),
        "check_category_spaces": checks.check_category_spaces(cats),
        "profile_maintenance": checks.profile_maintenance(cats),
        "check_order_number_spaces": checks.check_order_number_spaces(bronze_sales),
    }


def gold_check_frames(gold_table: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    dim_c, dim_p, fact = gold_table("dim_customers"), gold_table("dim_products"), gold_table("fact_sales")
    return {
        "check_customer_key_unique": checks.check_customer_key_unique(dim_c),
        "check_product_key_unique": checks.check_product_key_unique(dim_p),
        "check_fact_integrity": checks.check_fact_integrity(fact, dim_c, dim_p),
        "check_dimension_fanout": checks.check_dimension_fanout(dim_c, dim_p),
    }


def run_checks(store: TableStore, frames: dict[str, DataFrame], layer: str, run_id: str | None = None) -> DataFrame:
    """Save every check's offending rows under ``<layer>`` and report how many each returned.

    ``passed`` is true for an empty result and NULL for value profiles, which are
    checked by eye.
    """
    run_id = run_id or new_run_id()
    written = [store.write(df, layer, name, run_id) for name, df in frames.items()]
    store.publish(written, run_id)
    rows = [(w.table, w.rows, None if w.table in PROFILES else w.rows == 0) for w in written]
    return store.spark.createDataFrame(rows, "check_name string, result_rows bigint, passed boolean")


# Customer merge -----------------------------------------------------------------------------

APPLIED_FILES = "applied_customer_files"
MERGE_ATTEMPTS = 5
LATEST_RAW = "customer_latest_raw"


def upsert_customers(store: TableStore, lines: DataFrame, settings: RunSettings, run_id: str | None = None) -> DataFrame:
    """``merge_customers``, started anew whenever another writer publishes in the meantime."""
    for attempt in range(1, MERGE_ATTEMPTS + 1):
        try:
            return merge_customers(store, lines, settings, run_id)
        except Superseded:
            if attempt == MERGE_ATTEMPTS:
                raise
    raise AssertionError("not reached")


def merge_customers(store: TableStore, lines: DataFrame, settings: RunSettings, run_id: str | None = None) -> DataFrame:
    """Merge landed CRM customer files into silver customers by ``cst_id``.

    The newest raw row per id is kept in ``bronze/customer_latest_raw``; new
    files are merged into it (keeping the newest is associative, so files may be
    applied in any order).  Only the ids they touch are recomputed and get
    re-cleaned silver rows stamped with this merge's time; other rows are copied.  Files already applied are skipped, so a
    rerun changes nothing.  Rejected lines are quarantined.
    """
    spark = store.spark
    run_id = run_id or new_run_id()
    seen = store.last_version()
    # The applied files are published together with the tables they went into.
    known = store.current_path("bronze", APPLIED_FILES)
    applied = store.spark.read.parquet(known) if known else spark.createDataFrame([], "file_name string, run_id string")
    pending = lines.where(F.col("target_table") == "crm_cust_info").join(applied, "file_name", "left_anti")
    if pending.isEmpty():
        return store.read("silver", "crm_cust_info")
    new_rows = extracts.accepted_rows(pending, "crm_cust_info").drop("file_name", "line_no", "arrived_at")

    state = store.read("bronze", LATEST_RAW)
    current_silver = store.read("silver", "crm_cust_info")
    order = [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in silver.CUSTOMER_TIEBREAK]
    # Only ids present in the new rows are recomputed; every other row is copied
    # as it is, so a merge shuffles the changes, not the whole table.  NULL ids
    # are one group, touched when the new rows hold a NULL id.
    null_touched = new_rows.where(F.col("cst_id").isNull()).limit(1).count() > 0

    def split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        touched = rows_matching(df, new_rows, F.col("cst_id"), F.col("cst_id"))
        kept = rows_not_matching(df, new_rows, F.col("cst_id"), F.col("cst_id"))
        if null_touched:
            touched = touched.unionByName(df.where(F.col("cst_id").isNull()))
            kept = kept.where(F.col("cst_id").isNotNull())
        return touched, kept

    state_touched, state_kept = split(state)
    _, silver_kept = split(current_silver)
    refreshed_state = keep_latest(state_touched.unionByName(new_rows), ["cst_id"], order)
    merged_state = state_kept.unionByName(refreshed_state)
    new_silver = silver_kept.unionByName(silver.silver_customers(refreshed_state, settings))

    ws = store.write(merged_state, "bronze", LATEST_RAW, run_id)
    wc = store.write(new_silver, "silver", "crm_cust_info", run_id)
    rejects = extracts.extract_rejects(pending.where(F.col("target_table") == "crm_cust_info"))
    store.append_rows(rejects.withColumn("run_id", F.lit(run_id)), "_quarantine_customer_files")
    now_applied = applied.unionByName(pending.select("file_name").distinct().withColumn("run_id", F.lit(run_id)))
    wa = store.write(now_applied, "bronze", APPLIED_FILES, run_id)
    store.publish([ws, wc, wa], run_id, after=seen)
    store.append_log([(run_id, "silver", "crm_cust_info", None, wc.rows, wc.seconds, "merged", None)])
    return store.read("silver", "crm_cust_info")


def initialise_customers(store: TableStore, crm_cust_info: DataFrame, settings: RunSettings, run_id: str | None = None) -> None:
    """Seed the customer merge state and silver customers from a full extract."""
    run_id = run_id or new_run_id()
    order = [F.col("cst_create_date").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in silver.CUSTOMER_TIEBREAK]
    latest = keep_latest(crm_cust_info, ["cst_id"], order)
    ws = store.write(latest, "bronze", LATEST_RAW, run_id)
    wc = store.write(silver.silver_customers(store.spark.read.parquet(ws.path), settings), "silver", "crm_cust_info", run_id)
    store.publish([ws, wc], run_id)


# End to end ---------------------------------------------------------------------------------

RUN_STATE = "_run_state"
RUN_STATE_SCHEMA = T.StructType(
    [T.StructField("run_id", T.StringType()), T.StructField("step", T.StringType()), T.StructField("finished_at", T.TimestampNTZType())]
)


def refresh_warehouse(
    store: TableStore,
    given: dict[str, DataFrame],
    lines: DataFrame,
    settings: RunSettings,
    run_id: str,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Landed files -> bronze -> silver -> gold -> checks, resumable by ``run_id``.

    Each completed step is recorded in ``_run_state``; calling again with the same
    ``run_id`` skips the recorded steps, so a stop at any point resumes without
    loading a line twice.  The last published gold stays readable throughout.
    ``stop_after`` ends the run after the named step (used to exercise resuming).
    Returns the published sales fact, or None when the run stopped before the end.
    """
    spark = store.spark
    done = {
        r["step"]
        for r in store.read_rows(RUN_STATE, RUN_STATE_SCHEMA).where(F.col("run_id") == run_id).select("step").collect()
    }

    def finish(step: str) -> bool:
        state = spark.createDataFrame([(run_id, step)], "run_id string, step string").select(
            "run_id", "step", F.localtimestamp().cast("timestamp_ntz").alias("finished_at")
        )
        store.append_rows(state, RUN_STATE)
        return stop_after == step

    def bronze_read(t: str) -> DataFrame:
        return store.read("bronze", t)

    def silver_read(t: str) -> DataFrame:
        return store.read("silver", t)

    def gold_read(t: str) -> DataFrame:
        return store.read("gold", t)

    def silver_checks() -> None:
        frames = silver_check_frames(silver_read, bronze_read("crm_sales_details"), settings)
        results = run_checks(store, frames, "silver_checks", run_id)
        store.append_rows(results.withColumn("run_id", F.lit(run_id)), "_check_results")

    def gold_checks() -> None:
        results = run_checks(store, gold_check_frames(gold_read), "gold_checks", run_id)
        store.append_rows(results.withColumn("run_id", F.lit(run_id)), "_check_results")
    steps: list[tuple[str, Callable[[], object]]] = [
        ("bronze", lambda: load_bronze(store, given, lines, run_id, settings.load_ts)),
        ("silver", lambda: load_silver(store, bronze_read, settings, run_id)),
        ("gold", lambda: publish_gold(store, silver_read, run_id)),
        ("silver_checks", silver_checks),
        ("gold_checks", gold_checks),
    ]
    for step, action in steps:
        if step in done:
            continue
        action()
        if finish(step):
            return None
    return store.read("gold", "fact_sales")



def refresh_warehouse_at(
    store: TableStore,
    given: dict[str, DataFrame],
    landing: str | dict[str, str],
    settings: RunSettings,
    run_id: str,
) -> DataFrame | None:
    """``refresh_warehouse`` from a landing location, with the run's as-of date and load time."""
    return refresh_warehouse(store, given, landed_lines_at(store.spark, landing), settings, run_id)
