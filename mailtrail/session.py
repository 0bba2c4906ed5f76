"""SparkSession creation and the configuration that the jobs depend on."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # All reports compute days, weeks and months in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Duplicate JSON keys are valid, and the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The default INT96 has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream; see scale.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Skew is measured in compressed bytes, and rows that share a key compress several times better
# than others, so Spark's default thresholds miss hot keys. Values set on the session take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required and default settings to a running session. Every reader calls this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    apply_defaults(spark, DEFAULT_SETTINGS)
    return spark


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session, and return their names."""
    missing = [name for name in settings if spark.conf.get(name, None) is None]
    for name in missing:
        spark.conf.set(name, settings[name])
    return missing


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def job_session(app_name: str) -> SparkSession:
    """Return the session configured by `spark-submit`, or a local one under plain Python."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return create_local_session()
    return configure(SparkSession.builder.appName(app_name).getOrCreate())


def create_local_session(cores: int | str = "*", memory: str = "4g") -> SparkSession:
    """Create a local-mode session for development and tests."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("mailtrail")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Recording the Python call site costs several JVM calls per column operation.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
    return configure(builder.getOrCreate())
