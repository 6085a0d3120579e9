"""Archive that stores each download as a file at ``<file_id>/<encoded file name>``."""

from pyspark.sql import DataFrame, SparkSession

from barframe.sources.folders import read_files, write_files

# File names are percent-encoded, and those too long for a file system are split into nested path
# segments. A tilde is appended if the last segment is empty or ends in a dot, to keep the path
# valid. This is reversible because the encoded name never contains a literal tilde.
_ENCODED_NAME_EXPR = r"""
    regexp_replace(
        regexp_replace(url_encode(file_name), '(.{250})', '$1/'), r'(?<![^./])\z', '~'
    )
"""


def write_download_archive(files: DataFrame, folder: str) -> None:
    """Write downloads to an archive from the executors. Null ``content`` produces an empty file."""
    write_files(
        files.selectExpr(
            f"file_id || '/' || {_ENCODED_NAME_EXPR} AS path",
            "binary(content) AS content",
        ),
        folder,
    )


def read_download_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive into a DataFrame of downloads, restoring the original file names."""
    encoded_name_expr = "regexp_replace(relative_path, '^[^/]*|[/~]', '')"
    return read_files(spark, folder).selectExpr(
        "bigint(substring_index(relative_path, '/', 1)) AS file_id",
        f"url_decode({encoded_name_expr}) AS file_name",
        "modified AS received_at",
        "string(content) AS content",
    )
