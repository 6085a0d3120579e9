"""Tests that runs, restarts and incremental refreshes match a single uninterrupted full run."""

import os
import re
import shutil
import time
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from barframe.cli import main
from barframe.plans.warehouse import Options, Warehouse
from barframe.sources.tables import read_table
from tests.builders import make_bar, columns, series, table, weekdays

pytestmark = pytest.mark.slow

BUCKETS = 3


def sawtooth_closes(length: int, period: int) -> list[int]:
    return [20 + step % period for step in range(length)]


HISTORY = [
    row
    for n, symbol in enumerate("ABCDEF")
    for row in series(sawtooth_closes(45, n + 3), first_seq=100 * n, symbol=symbol)
    if row["seq"] != 35
]
# Covers a late-arriving bar for a gap-filled date, a correction that must not overwrite the
# existing bar, new dates, and a new symbol.
FEED = [
    make_bar(1000, str(weekdays(45)[35]), 31),
    make_bar(1001, str(weekdays(45)[36]), 99),
    *series([40, 41, 5], first_seq=1002, start="2024-03-04", high=90),
    *series(sawtooth_closes(33, 4), first_seq=1010, symbol="NEW"),
]


def list_data_files(folder: str) -> set[Path]:
    return set(Path(folder).rglob("part-*"))


def test_refresh_preserves_time_zone_extra_columns_and_export_keys(spark, tmp_path):
    def make_timestamped_df(rows):
        bars_df = table(spark, rows, "raw_bars").selectExpr(
            "*", "nullif(seq, 31) AS gain", "1 unused"
        )
        return bars_df.withColumn("date", expr("timestamp(date || ' 00:00:00+08:00')"))

    bars = series(sawtooth_closes(36, 4))
    root = str(tmp_path / "out")
    make_timestamped_df(bars[:35]).write.parquet(
        history_path := str(tmp_path / "history")
    )
    make_timestamped_df(bars[35:]).write.parquet(
        update_path := str(tmp_path / "monday")
    )
    options = ["--time-zone", "Asia/Taipei", "--extra", "gain:BIGINT", "--export-keys"]
    main(["run", root, "--bars", history_path, *options])
    main(["refresh", root, "--bars", update_path, "--name", "monday"])

    exported = columns(Warehouse(spark, root).export.read())
    assert exported["gain"] == [29, 30, 32, 33, 34, 35] and "unused" not in exported
    assert exported["date"] == [weekdays(36)[n] for n in exported["gain"]]
    with pytest.raises(ValueError, match="was made with"):
        Warehouse(spark, root, options=Options())


def write_download(path: Path, bars: list[dict]) -> str:
    column_names = ["date", "open", "high", "low", "close", "adj_close", "volume"]
    csv_rows = [
        [str(row[name]) for name in column_names]
        for row in bars
        if row["symbol"] == "A"
    ]
    path.write_text("\n".join(map(",".join, [column_names, *csv_rows])))
    return str(path)
