"""Streaming ingestion of downloaded CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barframe.schemas import PARSED_LINES_SCHEMA, REJECTED_FILES_SCHEMA
from barframe.sources.csv_files import (
    parse_files,
    read_skipped_downloads,
    read_download_folder,
    refused_files,
)
from barframe.sources.files import FileSystemClient
from barframe.sources.scratch import temporary_tables
from barframe.streaming.job import StreamJob


class CsvIngestJob(StreamJob):
    """Appends each file's parsed lines to a raw table, or records why the file was rejected.

    Files are deduplicated on ``file_id`` in the state store, and Spark's file sink commits each
    batch exactly once, so neither redelivery nor a restart produces duplicate rows.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.raw_path = f"{folder}/raw"
        self.refused_path = f"{folder}/refused_files"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_files(stream.dropDuplicates(["file_id"]))
        rejected_df = refused_files(stream).dropDuplicates(["file_id"])
        return {
            "raw": parsed_df.writeStream.format("parquet").option(
                "path", self.raw_path
            ),
            "refused": rejected_df.writeStream.format("parquet").option(
                "path", self.refused_path
            ),
        }

    def drain_folder(self, path: str) -> None:
        """Ingest or reject every file that has arrived under a folder since the last call.

        Spark's file source skips empty and hidden files, so those are copied to a staging table
        that the same queries read. A download must therefore be fully written before it enters the
        folder, even under a hidden name. A job's checkpoints are compatible with either this method
        or :meth:`drain`, not both.
        """
        file_stream = read_download_folder(self.spark, path, as_stream=True)
        staging_path = f"{self.folder}/passed_over"
        with temporary_tables(self.spark):
            skipped_df = read_skipped_downloads(self.spark, path)
            if FileSystemClient(self.spark).glob(staging_path, "part-*"):
                skipped_df = skipped_df.join(
                    self.spark.read.parquet(staging_path), "file_id", "left_anti"
                )
            skipped_df.write.mode("append").parquet(staging_path)
        self.drain(
            file_stream.unionByName(
                self.spark.readStream.schema(file_stream.schema).parquet(staging_path)
            )
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(PARSED_LINES_SCHEMA).parquet(self.raw_path)

    def refused(self) -> DataFrame:
        """Read the rejected files and their rejection reasons."""
        return self.spark.read.schema(REJECTED_FILES_SCHEMA).parquet(self.refused_path)
