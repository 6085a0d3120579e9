"""Completion markers that distinguish complete outputs from partial writes.

Writers save the schema to a marker file after writing the data. Overwriting the folder deletes the
marker first, so it only exists when the data is complete. The saved schema also allows an empty
table to be read with its columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barframe.sources.files import FileSystemClient

_MARKER_FILE = "_schema.json"


class UnfinishedOutputError(RuntimeError):
    """Raised when reading an output that is missing or only partially written."""


def mark_complete(folder: str, rows: DataFrame) -> None:
    """Write the completion marker, containing the schema of ``rows``, to ``folder``."""
    FileSystemClient(rows.sparkSession).write_record(
        f"{folder}/{_MARKER_FILE}", rows.schema.jsonValue()
    )


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Return whether the last write to a folder completed."""
    return FileSystemClient(spark).read_record(f"{folder}/{_MARKER_FILE}") is not None


def read_completed_schema(spark: SparkSession, folder: str) -> StructType:
    """Read the schema from a folder's marker, raising :class:`UnfinishedOutputError` if absent."""
    schema_json = FileSystemClient(spark).read_record(f"{folder}/{_MARKER_FILE}")
    if schema_json is None:
        raise UnfinishedOutputError(f"{folder} has not been written to its end")
    return StructType.fromJson(schema_json)


def list_completed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """List the folders under ``parent`` that match a glob pattern and have a completion marker."""
    return [
        path.rpartition("/")[0]
        for path in FileSystemClient(spark).glob(parent, f"{pattern}/{_MARKER_FILE}")
    ]
