"""Header validation and parsing for downloaded CSV files of daily bars.

A files DataFrame has the columns ``file_id``, ``file_name`` and ``content``. Each file holds the
daily history of one symbol, so it fits in a single row; processing is parallelised across files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, when

from barframe.functions import csv_text
from barframe.functions.numbers import parse_decimal
from barframe.functions.windows import DAILY
from barframe.operators.cleaning import (
    deduplicate_by_arrival,
    is_complete,
    parse_raw_bars,
)
from barframe.schemas import BAR_COLUMNS, MEASURES, OHLCV
from barframe.sources.folders import SKIPPED_FILE_CONDITION, read_files

REQUIRED_COLUMNS = ("date", *OHLCV)
LINE_ORDER = ("file_id", "line_no")

_KNOWN_COLUMNS = ("date", *MEASURES)
_MISSING_COLUMNS_EXPR = f"array_except(array{REQUIRED_COLUMNS}, header)"
_EXTRA_COLUMNS_EXPR = f"array_remove(array_except(header, array{_KNOWN_COLUMNS}), '')"


def read_download_folder(
    spark: SparkSession, path: str, as_stream: bool = False
) -> DataFrame:
    """Read a file, or every file under a folder, into a DataFrame of downloads.

    A batch read includes every file regardless of name or size; files without bars are rejected
    during validation. With ``as_stream``, Spark's streaming file source monitors the folder
    instead, and it skips the files returned by :func:`read_skipped_downloads`.

    ``file_id`` increases with the file's modification time in seconds, with a hash of the path as
    a tiebreaker, so it is stable across runs.
    """
    if as_stream:
        files = (
            spark.readStream.format("binaryFile")
            .schema(
                "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
            )
            .load(path, recursiveFileLookup=True)
            .withColumnRenamed("modificationTime", "modified")
        )
    else:
        files = read_files(spark, path)
    return _to_downloads(files)


def read_skipped_downloads(spark: SparkSession, path: str) -> DataFrame:
    """Read the downloads Spark skips: empty files and hidden paths (``.`` or ``_`` prefix)."""
    return _to_downloads(read_files(spark, path, where=SKIPPED_FILE_CONDITION))


def _to_downloads(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "shiftleft(unix_seconds(modified), 31) + shiftrightunsigned(xxhash64(path), 33) AS file_id",
        "substring_index(path, '/', -1) AS file_name",
        "modified AS received_at",
        "string(content) AS content",
    )


def symbol_from_file_name() -> Column:
    """Extract the symbol from a file name of the form ``SYMBOL_firstday_lastday.csv``."""
    return F.expr("substring_index(file_name, '_', 1)")


def get_earliest_downloads(files: DataFrame) -> DataFrame:
    """Return the earliest file for each symbol."""
    earliest_ids = files.groupBy(symbol_from_file_name()).agg(
        F.expr("min(file_id) AS file_id")
    )
    return files.join(earliest_ids, "file_id", "left_semi")


def validate_files(files: DataFrame) -> DataFrame:
    """Validate each file, adding ``symbol``, ``header``, ``status`` and ``missing_columns``.

    The status is ``empty``, ``missing_columns``, ``no_rows`` or ``ok``. Header names must match
    exactly but may appear in any order.
    """
    missing_expr = f"array_join({_MISSING_COLUMNS_EXPR}, ',')"
    status = (
        when(F.expr("coalesce(content, '') = ''"), "empty")
        .when(F.expr(f"size({_MISSING_COLUMNS_EXPR}) > 0"), "missing_columns")
        .when(csv_text.has_data_line("content"), "ok")
        .otherwise("no_rows")
    )
    return (
        files.withColumn("header", csv_text.header_line("content"))
        .withColumn("header", csv_text.fields("header"))
        .withColumns({"symbol": symbol_from_file_name(), "status": status})
        .selectExpr(
            "*",
            f"IF(status = 'missing_columns', {missing_expr}, NULL) AS missing_columns",
        )
    )


def refused_files(files: DataFrame) -> DataFrame:
    """Return the files that fail validation, with the rejection reason."""
    return (
        validate_files(files)
        .filter("status != 'ok'")
        .selectExpr(
            "file_id", "file_name", "symbol", "status AS reason", "missing_columns"
        )
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse files that have the required columns into one typed row per non-empty data line.

    ``line_no`` is 1-based and counts every line of the file. Missing or malformed fields become
    null and the row is kept. Unrecognised named columns are collected in the ``extras`` map.
    Also supports streaming DataFrames.
    """
    index_exprs = [
        f"int(array_position(header, '{name}')) - 1 AS {name}"
        for name in _KNOWN_COLUMNS
    ]
    data_lines = (
        validate_files(files)
        .filter(f"size({_MISSING_COLUMNS_EXPR}) = 0")
        .withColumn("content", csv_text.lines("content"))
        .selectExpr(
            "file_id",
            "symbol",
            "content",
            "header",
            f"{_EXTRA_COLUMNS_EXPR} AS others",
            *index_exprs,
        )
        .selectExpr("* EXCEPT (content)", "posexplode(content) AS (line_index, line)")
        .filter("line_index > 0 AND line != ''")
        .withColumn("fields", csv_text.fields("line"))
    )
    extra_value_expr = "trim(get(fields, int(array_position(header, name)) - 1))"
    string_df = data_lines.selectExpr(
        "file_id",
        "line_index + 1 AS line_no",
        "symbol",
        *[f"trim(get(fields, {name})) AS {name}" for name in _KNOWN_COLUMNS],
        f"map_from_arrays(others, transform(others, name -> {extra_value_expr})) AS extras",
    )
    numeric_df = string_df.withColumns({name: parse_decimal(name) for name in MEASURES})
    return parse_raw_bars(numeric_df).selectExpr(*LINE_ORDER, *BAR_COLUMNS, "extras")


def files_to_feed(files: DataFrame) -> DataFrame:
    """Convert each file's first line per date to a feed message, using ``file_id`` as ``seq``."""
    return deduplicate_by_arrival(
        parse_files(files), ["line_no"], DAILY.split_by("file_id")
    ).selectExpr(
        "file_id AS seq",
        "timestamp(NULL) AS received_at",
        "symbol",
        "string(date) AS date",
        *MEASURES,
        "extras",
    )


def build_ingestion_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per file with its size, status and aggregates of its ingested ``lines``."""
    totals = lines.groupBy("file_id").agg(
        F.expr("count(*) AS row_count"),
        F.expr("min(date) AS first_date"),
        F.expr("max(date) AS last_date"),
        F.expr("sum(close) AS close_sum"),
        F.expr("sum(volume) AS volume_sum"),
    )
    size_expr = "bigint(coalesce(octet_length(content), 0)) AS size_bytes"
    validated_df = validate_files(files).selectExpr(
        "file_id", "file_name", "symbol", size_expr, "status"
    )
    return validated_df.join(totals, "file_id", "left").fillna({"row_count": 0})


def audit_files(files: DataFrame) -> DataFrame:
    """Return one row per file with its status and counts of invalid and duplicate lines."""
    daily_counts = (
        parse_files(files)
        .groupBy("file_id", "date")
        .agg(F.expr("count(*) AS lines"), count_if(~is_complete()).alias("incomplete"))
    )
    count_exprs = {
        "data_rows": "sum(lines)",
        "bad_date_rows": "sum(lines) FILTER (WHERE date IS NULL)",
        "incomplete_rows": "sum(incomplete)",
        "repeated_rows": "sum(lines - 1) FILTER (WHERE date IS NOT NULL)",
    }
    file_counts = daily_counts.groupBy("file_id").agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()]
    )
    return (
        validate_files(files)
        .selectExpr(
            "file_id",
            "status",
            "missing_columns",
            "coalesce(array_contains(header, 'adj_close'), false) AS has_adj_close",
        )
        .join(file_counts, "file_id", "left")
        .fillna(0, list(count_exprs))
    )
