"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from barframe.schemas import INPUT_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in :data:`barframe.schemas.INPUT_SCHEMAS` from ``data_dir``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))
