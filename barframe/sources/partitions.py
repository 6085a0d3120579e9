"""Overwrite selected partitions of a plain Parquet or CSV folder."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from barframe.sources.files import FileSystemClient

_REPLACE_MARKER_FILE = "_replacing.json"


@contextmanager
def replacing_partitions(
    spark: SparkSession, path: str, pattern: str, should_replace: Callable[[str], bool]
) -> Iterator[None]:
    """Guard a dynamic partition overwrite in this context against stale and lost partitions.

    Spark commits partitions only after all are written, but it leaves a partition unchanged if it
    receives no rows, and a crash during the commit can lose one. Stale partitions are truncated on
    exit, and :func:`has_lost_partitions` detects lost ones. ``pattern`` is a glob for partition
    folders, and ``should_replace`` filters them by relative path.
    """
    fs = FileSystemClient(spark)
    old_files = _list_data_files(fs, path, pattern)
    old_files = {
        file: folder for file, folder in old_files.items() if should_replace(folder)
    }
    marker = {"pattern": pattern, "partitions": sorted(set(old_files.values()))}
    fs.write_record(f"{path}/{_REPLACE_MARKER_FILE}", marker)
    yield
    for folder in {
        old_files[file]
        for file in _list_data_files(fs, path, pattern)
        if file in old_files
    }:
        # Unlike an unpartitioned write, a partitioned write of an empty DataFrame creates no data file.
        empty_writer = (
            spark.range(0).selectExpr("id", "id AS none").write.partitionBy("none")
        )
        empty_writer.save(
            f"{path}/{folder}", "parquet", "overwrite", partitionOverwriteMode="static"
        )
    fs.write_record(f"{path}/{_REPLACE_MARKER_FILE}", {})


def has_lost_partitions(spark: SparkSession, path: str) -> bool:
    """Return whether an overwrite failed between deleting a partition and committing the new one."""
    fs = FileSystemClient(spark)
    marker = fs.read_record(f"{path}/{_REPLACE_MARKER_FILE}")
    if not marker:
        return False
    existing_partitions = set(_list_data_files(fs, path, marker["pattern"]).values())
    return not existing_partitions.issuperset(marker["partitions"])


def _list_data_files(fs: FileSystemClient, path: str, pattern: str) -> dict[str, str]:
    """Map each data file to the relative path of its partition."""
    depth = pattern.count("/") + 1
    data_files = fs.glob(path, f"{pattern}/part-*")
    return {file: "/".join(file.split("/")[-depth - 1 : -1]) for file in data_files}
