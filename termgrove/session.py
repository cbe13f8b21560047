"""SparkSession setup with the recommended configuration for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Graph traversals checkpoint their state repeatedly; let Spark clean up obsolete checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Graph traversals repeat the same few stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # JVM lowercasing saves each executor several seconds of loading ICU case mappings.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of each column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With the Spark UI disabled, retaining plans for an iterative job's many completed queries wastes memory.
    "spark.ui.enabled": "false",
    "spark.sql.ui.retainedExecutions": "20",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The jobs produce the same results on any other session."""
    builder = SparkSession.builder.appName("termgrove")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
