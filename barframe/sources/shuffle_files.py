"""Shuffle file cleanup to free executor disk space between the steps of a long job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this context, make Spark delete each query's shuffle files as soon as it finishes.

    Otherwise they remain until the next JVM garbage collection and accumulate over many writes.
    The setting is session-wide, so only the context that enabled it disables it on exit.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING).lower() == "true":
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, False)
