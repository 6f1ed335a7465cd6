"""Spark sessions for tests."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from tablegate.core import skew

# Tests run many tiny queries, so the JVM's optimising (C2) compiler is not worth its overhead.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session in a time zone with daylight saving time, which must not affect any result."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "catalog"))
        .config("spark.checkpoint.dir", str(base_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def create_large_scale_session(spark: SparkSession) -> SparkSession:
    """Create a session that simulates large data by disabling auto-broadcast joins and lowering the hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(skew.SAMPLE_FRACTION_SETTING, "1")
    session.conf.set(skew.MIN_ROWS_SETTING, "2")
    return session
