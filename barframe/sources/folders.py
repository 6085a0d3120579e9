"""Read and write whole files on the executors.

Spark's built-in readers skip empty files and files whose names start with a dot or an underscore,
and its writers do not allow custom file names. This module therefore uses Arrow's file systems,
which support local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from barframe.shipping import register_pickle_by_value
from barframe.sources.files import FileSystemClient
from barframe.sources.literals import create_local_df
from barframe.sources.scratch import materialise

register_pickle_by_value(__name__)

_BYTES_PER_TASK = 64 << 20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_FILE_OPEN_COST_BYTES = 1 << 20
# Matches the files that Spark's readers skip. Spark treats a name containing "=" as a partition.
SKIPPED_FILE_CONDITION = (
    "size = 0 OR relative_path RLIKE '(^|/)([.][^/]*|_[^/=]*)(/|$)'"
)


def read_files(spark: SparkSession, path: str, where: str = "true") -> DataFrame:
    """Read a file or folder tree as ``path``, ``relative_path``, ``modified`` and ``content``.

    Subfolders are listed on the executors. The listing is materialised so that a retried task
    cannot pick up files that arrived later. Only files whose ``size`` and ``relative_path`` satisfy
    the ``where`` predicate are opened.
    """
    filesystem, root = _resolve_file_system(spark, path)
    root_info = filesystem.get_file_info(root)
    if root_info.type == fs.FileType.NotFound:
        raise FileNotFoundError(f"{path} does not exist")
    entries = (
        [root_info]
        if root_info.is_file
        else filesystem.get_file_info(fs.FileSelector(root))
    )

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in filesystem.get_file_info(batch["path"].to_pylist()):
                selector = fs.FileSelector(entry.path, recursive=True)
                file_infos = (
                    [entry] if entry.is_file else filesystem.get_file_info(selector)
                )
                files = [
                    (x.path, x.mtime_ns // 1000, x.size)
                    for x in file_infos
                    if x.is_file
                ]
                if files:
                    yield pa.record_batch(
                        list(map(list, zip(*files))), ["path", "micros", "size"]
                    )

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = [
                _read_bytes(filesystem, file) for file in batch["path"].to_pylist()
            ]
            yield batch.append_column("content", pa.array(contents, pa.binary()))

    top_level_df = create_local_df(
        spark, [(entry.path,) for entry in entries], "path STRING"
    )
    listing_df = top_level_df.mapInArrow(
        list_files, "path STRING, micros BIGINT, size BIGINT"
    )
    listing_df = listing_df.selectExpr(
        "*", f"substring(path, {len(root) + 2}) AS relative_path"
    )
    listing_df = materialise(listing_df.filter(where), "file-list")
    total_cost_bytes = (
        listing_df.selectExpr(f"sum(size + {_FILE_OPEN_COST_BYTES})").first()[0] or 0
    )
    return (
        listing_df.drop("size")
        .repartition(total_cost_bytes // _BYTES_PER_TASK + 1, "path")
        .mapInArrow(
            read_contents,
            "path STRING, micros BIGINT, relative_path STRING, content BINARY",
        )
        .selectExpr(
            "path", "relative_path", "timestamp_micros(micros) AS modified", "content"
        )
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's binary ``content`` to its relative ``path`` under a folder.

    Writes are idempotent: a retried task writes the same bytes to the same paths.
    """
    filesystem, root = _resolve_file_system(files.sparkSession, folder)
    filesystem.create_dir(root)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                filesystem.create_dir(f"{root}/{path}".rpartition("/")[0])
                with filesystem.open_output_stream(
                    f"{root}/{path}", compression=None
                ) as stream:
                    stream.write(content.as_py() or b"")
            yield batch.select(["path"])

    written_df = files.select("path", "content").mapInArrow(
        write_batches, "path STRING"
    )
    written_df.write.format("noop").mode("overwrite").save()


def _resolve_file_system(spark: SparkSession, path: str) -> tuple[fs.FileSystem, str]:
    """Qualify a path as Spark would, and return the matching Arrow file system and path."""
    uri = quote(FileSystemClient(spark).full_path(path), safe=":/@")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _read_bytes(filesystem: fs.FileSystem, path: str) -> bytes:
    with filesystem.open_input_stream(path, compression=None) as stream:
        return stream.readall()
