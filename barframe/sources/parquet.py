"""Parquet I/O tuned for tables that consist mostly of double columns."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import DoubleType

from barframe.sources.completion import (
    read_completed_schema,
    is_finished,
    mark_complete,
)


class ParquetTable:
    """A plain Parquet folder that is overwritten in full and read by later runs."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def is_complete(self) -> bool:
        """Return whether the last overwrite completed."""
        return is_finished(self.spark, self.path)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the table and mark it complete."""
        parquet_writer(rows).mode("overwrite").save(self.path)
        mark_complete(self.path, rows)

    def read(self) -> DataFrame:
        """Read the table with its saved schema."""
        return self.spark.read.schema(
            read_completed_schema(self.spark, self.path)
        ).parquet(self.path)


def parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Prices and indicators have high cardinality, so dictionary encoding doubles the write cost
    without reducing file size.
    """
    dictionary_cols = [
        field.name for field in rows.schema if field.dataType != DoubleType()
    ]
    options = {f"parquet.enable.dictionary#{name}": True for name in dictionary_cols}
    return rows.write.format("parquet").options(
        **{"parquet.enable.dictionary": False}, **options
    )


def compact_parquet_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a zstd :func:`parquet_writer` for large persistent tables, where size matters most."""
    return parquet_writer(rows).option("compression", "zstd")


def save_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    parquet_writer(rows).mode("overwrite").save(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
