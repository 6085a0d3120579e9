"""Small-file I/O and listing on any Hadoop-compatible file system (local, HDFS, S3, ...)."""

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop ``FileSystem`` wrapper for operations that Spark's readers and writers lack."""

    def __init__(self, spark: SparkSession) -> None:
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the full paths of subfolders and non-empty files that match a glob pattern."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        fs, hadoop_path = self._resolve(f"{escaped_folder}/{pattern}")
        return [
            status.getPath().toString()
            for status in fs.globStatus(hadoop_path) or ()
            if status.getLen() or status.isDirectory()
        ]

    def first_line(self, path: str) -> str:
        """Read the first line (e.g. a CSV header) of a plain or gzipped file, without the newline."""
        decompress = zlib.decompressobj(zlib.MAX_WBITS | 16).decompress
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            buffer = b""
            while b"\n" not in buffer and (chunk := stream.readNBytes(4096)):
                buffer += decompress(chunk) if path.endswith(".gz") else chunk
        finally:
            stream.close()
        return buffer.partition(b"\n")[0].decode()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write or overwrite a small file, creating parent folders as needed."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_bytes(self, path: str) -> bytes:
        """Read the contents of a small file."""
        fs, hadoop_path = self._resolve(path)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"{path} does not exist")
        stream = fs.open(hadoop_path)
        try:
            return stream.readAllBytes()
        finally:
            stream.close()

    def write_record(self, path: str, record: dict[str, Any]) -> None:
        """Write or overwrite a JSON record, creating parent folders as needed."""
        self.write_bytes(path, json.dumps(record, indent=2).encode())

    def read_record(self, path: str) -> dict[str, Any] | None:
        """Read a JSON record, or return ``None`` if it is missing or was only partially written."""
        try:
            return json.loads(self.read_bytes(path))
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def make_temporary_folder(self, parent: str) -> str:
        """Create a folder under ``parent`` that is deleted recursively when Spark exits."""
        path = f"{parent}/barframe-temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a folder under ``parent`` that is deleted recursively when the context exits."""
        path = self.make_temporary_folder(parent)
        try:
            yield path
        finally:
            fs, hadoop_path = self._resolve(path)
            fs.delete(hadoop_path, True)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
