"""Spark session setup and tuning for these jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These must be set before the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates more classes than the default codegen cache holds, and reuses many of them.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# These settings only affect performance, not results.
RECOMMENDED_SETTINGS = {
    # Shuffled hash joins avoid sorting the large side when the other side's partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches are aggregated per plan and month, exceeding the default sort fallback threshold.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # One open writer per month partition avoids sorting the fact tables on write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # The JVM does not JIT-compile longer methods, which wide tables such as the features generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "cellmart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``settings`` and deployment config override recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, RECOMMENDED_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set, and unset them on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
