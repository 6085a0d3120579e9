"""Base class and helpers for streaming jobs: starting, draining and idempotent sinks.

Bars may arrive arbitrarily late, so there are no watermarks. A job's aggregates live in Spark's
state store, each micro-batch emits only the updated keys, and the sink upserts them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Without a watermark the state outgrows the heap, so use RocksDB and checkpoint only its changelog.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """One or more streaming queries over an input, with outputs and checkpoints in a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's saved output."""

    def start(self, stream: DataFrame, **trigger: Any) -> list[StreamingQuery]:
        """Start the queries from their checkpoints, for example with ``processingTime="1 min"``."""
        # The checkpoint fixes the number of state partitions, and each costs a commit per batch.
        partition_settings = {
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            )
        }
        queries = []
        with _with_default_settings(
            self.spark, {**_STATE_STORE_SETTINGS, **partition_settings}
        ):
            for name, writer in self.writers(stream).items():
                writer = writer.option(
                    "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                )
                queries.append(
                    (writer.trigger(**trigger) if trigger else writer).start()
                )
        return queries

    def drain(self, stream: DataFrame) -> None:
        """Process all input that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def foreach_batch_with_revision(
    stream: DataFrame, save_batch: Callable[[DataFrame, int], Any]
) -> DataStreamWriter:
    """Pass each micro-batch's updated rows and its revision number to ``save_batch``.

    Revisions start at 1, reserving 0 for the initial load. A replayed batch keeps its revision.
    """
    return stream.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: save_batch(batch_df, batch_id + 1)
    )


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings not already set, for queries started inside the context."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
