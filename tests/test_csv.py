"""Tests for parsing downloaded files and writing CSV tables. All malformed files are synthetic."""

import csv
import os

import pytest
from pyspark.sql.types import StructType

from barframe.schemas import PARSED_LINES_SCHEMA, REJECTED_FILES_SCHEMA, VIEW_SCHEMAS
from barframe.sources.csv_files import (
    audit_files,
    parse_files,
    read_download_folder,
    refused_files,
)
from barframe.sources.csv_tables import HeaderMismatchError
from barframe.sources.symbol_table import CsvSymbolTable
from tests.builders import NOON, columns, day, table, weekdays
from tests.odd_data import SYMBOLS

HEADER = "date,open,high,low,close,adj_close,volume"
TREND_SCHEMA = VIEW_SCHEMAS["daily_trend"]


def files(spark, *contents):
    rows = [
        (n, "AB.C_2024_2025.csv", NOON, content) for n, content in enumerate(contents)
    ]
    return table(spark, rows, "bar_files")


def test_parses_each_file_using_its_own_header(spark):
    parsed_df = parse_files(
        files(
            spark,
            f"{HEADER}\n2024-01-02,1,2,3,4,5,6\n",
            '\ufeff"volume",note,close,low,high,open,date,close\r\n\r\n'
            '6,"a, ""b""", 4 ,"3",2e0,+1.,2024-01-02 00:00:00-05:00,9,surplus\r\n6',
        )
    )
    actual = columns(parsed_df, "file_id", "line_no")
    assert (
        parsed_df.dtypes
        == spark.createDataFrame([], StructType.fromDDL(PARSED_LINES_SCHEMA)).dtypes
    )
    assert (actual["line_no"], actual["symbol"]) == ([2, 3, 4], ["AB.C"] * 3)
    assert actual["date"] == [day("2024-01-02"), day("2024-01-02"), None]
    assert [actual[name][1] for name in HEADER.split(",")[1:]] == [1, 2, 3, 4, None, 6]
    assert actual["extras"] == [[], [("note", 'a, "b"')], [("note", None)]]


def test_parses_malformed_and_non_finite_numbers_as_null(spark):
    raw_values = [
        "-1.5e2",
        ".5",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x10",
        '"1,204.50"',
        "1.2.3",
        "\t1",
        "",
    ]
    content = "\n".join(
        [HEADER, *[f"2024-01-02,{value},1,1,1,1,1" for value in raw_values]]
    )
    actual = columns(parse_files(files(spark, content)), "line_no")
    assert actual["open"] == [-150, 0.5] + [None] * 9


def test_parses_long_quoted_field_without_truncation(spark):
    note = 'x,""' * 100_000
    parsed_df = parse_files(
        files(spark, f'note,{HEADER}\n"{note}",2024-01-02,1,2,3,4,5,6')
    )
    (row,) = parsed_df.collect()
    assert (row.volume, row.extras["note"]) == (6, 'x,"' * 100_000)


def test_rejects_files_without_bars_and_reports_reason(spark):
    contents = [
        None,
        "",
        "Download refused",
        "Date;Open",
        f"{HEADER}\n\r\n",
        "date,low",
    ]
    downloads_df = files(spark, *contents)
    rejected_df = refused_files(downloads_df)
    actual = columns(rejected_df, "file_id")
    assert rejected_df.columns == StructType.fromDDL(REJECTED_FILES_SCHEMA).names
    assert actual["reason"] == ["empty"] * 2 + ["missing_columns"] * 2 + [
        "no_rows",
        "missing_columns",
    ]
    assert actual["missing_columns"][-2:] == [None, "open,high,close,volume"]
    assert parse_files(downloads_df).count() == 0


def test_audit_counts_line_under_every_failed_check(spark):
    content = f"{HEADER}\n2024-01-02,1,1,1,1,1,1\n2024-01-02,1,1\n{HEADER}\n"
    (audit,) = audit_files(files(spark, content)).collect()
    assert tuple(audit) == (0, "ok", None, True, 3, 1, 2, 1)


def test_reads_all_files_and_assigns_ids_by_modification_time(spark, tmp_path):
    names = [
        "Z_1.csv",
        "A_2.CSV",
        "M N%20_3.csv",
        ".INX_4.csv",
        "_5.csv",
        "notes.txt",
        "NIL_6.csv",
    ]
    contents = [HEADER] * 6 + [""]
    folder = tmp_path / "my 100% downloads"
    for mtime, (name, content) in enumerate(zip(names, contents), start=1):
        path = folder / ("nested" if mtime % 2 else "") / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(content)
        os.utime(path, (mtime, mtime))
    downloads_df = read_download_folder(spark, str(folder))
    actual = columns(downloads_df, "file_id")
    assert (actual["file_name"], actual["content"]) == (names, contents)
    assert columns(refused_files(downloads_df), "file_id")["reason"] == [
        "no_rows"
    ] * 6 + ["empty"]


def test_csv_view_round_trip_is_lossless(spark, tmp_path):
    rows = [(symbol, day("1999-12-31"), 0.1 + 0.2, 1e-320, None) for symbol in SYMBOLS]
    view = CsvSymbolTable(spark, str(tmp_path / "my views" / "trend"), 2, TREND_SCHEMA)
    view.overwrite(table(spark, rows, TREND_SCHEMA))
    assert sorted(map(tuple, view.read().collect())) == sorted(rows)


def test_csv_view_with_missing_column_raises_header_mismatch(spark, tmp_path):
    view = CsvSymbolTable(spark, str(tmp_path), 1, TREND_SCHEMA)
    view.overwrite(
        table(spark, [("A", day("2024-01-02"), 1, 2, 3)], TREND_SCHEMA).drop("rsi_14")
    )
    with pytest.raises(HeaderMismatchError, match="lacks the columns.*rsi_14"):
        view.read()


def test_large_numeric_csv_is_split_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1024)
    rows = [("A", date, n / 7) for n, date in enumerate(weekdays(500))]
    export = CsvSymbolTable(session, str(tmp_path), 1, keep_keys=False)
    export.overwrite(table(session, rows, "symbol STRING, date DATE, close DOUBLE"))
    actual = export.read().selectExpr("close", "spark_partition_id() AS task").collect()
    assert sorted(row.close for row in actual) == [close for *_, close in rows]
    assert len({row.task for row in actual}) > 5
