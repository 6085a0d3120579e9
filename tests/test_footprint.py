"""Tests that jobs write compact files and keep partitions small as the input grows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barframe.operators.cleaning import clean_bars
from barframe.queries import inputs, streams
from barframe.session import ensure_min_partitions
from barframe.sources.files import FileSystemClient
from tests.builders import arrow_table, series, write_data_folder

TASK_SETTINGS = [
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
]


@pytest.fixture(autouse=True)
def default_task_settings(spark):
    yield
    for setting in TASK_SETTINGS:
        spark.conf.unset(setting)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("bars"))
    bars = series([20 + step % 4 for step in range(40)])
    write_data_folder(folder, raw_bars=bars[:39], bar_updates=bars[39:])
    return folder


def file_extensions(folder: Path) -> set[str]:
    return {file.suffix for file in folder.rglob("part-*")}


@pytest.mark.parametrize("gigabytes", [1, 6])
def test_feature_partition_count_scales_with_input_size(
    spark, data_dir, monkeypatch, capsys, gigabytes
):
    monkeypatch.setattr(FileSystemClient, "size", lambda *_: gigabytes * 10**9)
    inputs.training(spark, data_dir).explain()
    (num_partitions,) = re.findall(
        r"hashpartitioning\(symbol#\d+, (\d+)\)", capsys.readouterr().out
    )
    assert gigabytes * 1000 / int(num_partitions) < 10
    assert inputs.create_warehouse(spark, data_dir).buckets == int(num_partitions)


def test_raw_scan_parallelism_matches_requested_partition_count(spark, tmp_path):
    num_partitions = 4 * spark.sparkContext.defaultParallelism
    for i in range(num_partitions):
        bars = series([10, 11], first_seq=2 * i, symbol=f"S{i:04}")
        pq.write_table(arrow_table(bars, "raw_bars"), tmp_path / f"{i}.parquet")
    raw_df = spark.read.parquet(str(tmp_path)).selectExpr(
        "*", "spark_partition_id() AS scanned_by"
    )
    clean_rows = clean_bars(raw_df, partitions=num_partitions).collect()
    assert len(clean_rows) == 2 * num_partitions
    assert len({row.scanned_by for row in clean_rows}) == num_partitions


def test_ensure_min_partitions_only_increases_settings_as_needed(spark):
    ensure_min_partitions(spark, 1)
    assert [spark.conf.get(setting, None) for setting in TASK_SETTINGS] == [None, None]
    spark.conf.set(TASK_SETTINGS[0], 9000)
    for num_partitions in (5000, 4000):
        ensure_min_partitions(spark, num_partitions)
    assert [spark.conf.get(setting) for setting in TASK_SETTINGS] == ["9000", "5000"]
