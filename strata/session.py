"""A Spark session configured the way the warehouse jobs are designed to run."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime coalescing and a
# skew-join backstop), UTC wall-clock handling and ANSI arithmetic.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "strata",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    ``checkpoint_dir`` must be a folder every executor can reach (for example on
    HDFS or an object store); staged tables and surrogate-key work go there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
