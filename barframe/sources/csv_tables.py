"""Lossless reading and writing of CSV outputs with a header row."""

import csv
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StringType, StructType

from barframe.functions.windows import DAILY
from barframe.sources.files import FileSystemClient

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# On numeric data, higher compression levels are several times slower for little size reduction.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


class HeaderMismatchError(ValueError):
    """Raised when the header of a saved CSV output does not match the expected columns."""


def sort_within_symbol_partitions(rows: DataFrame, *leading_cols: str) -> DataFrame:
    """Partition by symbol and sort each partition by ``leading_cols``, symbol and date.

    A window is used because it makes Spark shuffle exactly when needed. With a plain repartition,
    Spark may optimise the shuffle away and still split a bucket's file across tasks.
    """
    numbered_df = rows.withColumn("_position", DAILY.position())
    return numbered_df.sortWithinPartitions(*leading_cols, "symbol", "_position").drop(
        "_position"
    )


def csv_writer(rows: DataFrame, compress: bool = False) -> DataFrameWriter:
    """Return an RFC 4180 CSV writer with a header, ISO dates and full-precision doubles."""
    return rows.write.format("csv").options(
        **_CSV_OPTIONS, **(_GZIP_OPTIONS if compress else {})
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV output with the given schema.

    One file's header is validated eagerly to give a clear error. Spark validates the other headers
    at read time, and fails on a malformed line rather than converting it to nulls.

    Only string columns can contain line breaks, so ``multiLine`` is disabled when there are none.
    This lets Spark split large uncompressed files across tasks.
    """
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    df = (
        spark.read.schema(schema)
        .options(
            **_CSV_OPTIONS,
            multiLine=has_string_columns,
            enforceSchema=False,
            mode="FAILFAST",
        )
        .csv(path)
    )
    # Use _jdf to keep the array in the JVM; the public inputFiles() copies every path to Python.
    if input_files := df._jdf.inputFiles():
        _validate_header(
            FileSystemClient(spark).first_line(unquote(input_files[0])),
            schema.names,
            path,
        )
    return df


def _validate_header(line: str, expected: list[str], path: str) -> None:
    header = next(csv.reader([line]))
    if header != expected:
        missing = [name for name in expected if name not in header]
        problem = (
            f"lacks the columns {missing}" if missing else f"has the columns {header}"
        )
        raise HeaderMismatchError(f"{path} {problem}; expected {expected}")
