"""SparkSession creation and recommended settings.

These settings do not affect results; every job also runs in a caller-provided session.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Large enough to hold 100 years of daily bars in the window operator's in-memory buffer.
    "spark.sql.windowExec.buffer.in.memory.threshold": "32768",
    # A full run generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site costs a dozen JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def ensure_min_partitions(spark: SparkSession, min_partitions: int) -> None:
    """Configure the session to use at least ``min_partitions`` for large scans and shuffles.

    An aggregation holds all of a task's keys in memory, and only these settings control how many
    tasks the keys are spread across. Spark reads them at execution time, so they are never
    restored or lowered. Small jobs still use few tasks: small files are not split, and small
    shuffle partitions are coalesced.
    """
    scan_parallelism = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    defaults = {
        "spark.sql.files.minPartitionNum": scan_parallelism
        or spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": shuffle_partitions,
    }
    for key, default in defaults.items():
        if min_partitions > int(spark.conf.get(key, None) or default):
            spark.conf.set(key, min_partitions)


def create_session(
    app_name: str = "barframe",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
