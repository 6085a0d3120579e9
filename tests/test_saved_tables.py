import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from barframe.sources import scratch
from barframe.sources.bucketing import symbol_bucket
from barframe.sources.completion import UnfinishedOutputError
from barframe.sources.periods import PeriodPartitioning, full_partition_range
from barframe.sources.symbol_table import SymbolTable
from tests.builders import make_clean_df, columns, day, series, table
from tests.comparison import assert_same_rows


def make_key_value_df(spark, **values):
    return table(spark, values.items(), "key STRING, value INT")


def test_failed_overwrite_leaves_table_incomplete(spark, tmp_path):
    symbol_table = SymbolTable(spark, str(tmp_path), 2)
    bars_df = make_clean_df(spark, series([1, 2, 3])).repartition(2, "symbol")
    symbol_table.overwrite(bars_df)
    failing_predicate = (
        "assert_true(spark_partition_id() < 0, 'made-up failure') IS NULL"
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        symbol_table.overwrite(bars_df.filter(failing_predicate))
    assert not symbol_table.is_complete()
    with pytest.raises(UnfinishedOutputError):
        symbol_table.read()


def test_replaces_series_tails_in_plain_parquet_without_rewriting_older_partitions(
    spark, tmp_path
):
    def replace_tail(symbol, start, closes):
        cutoffs_df = table(spark, [(symbol, day(start))], "symbol STRING, cut DATE")
        partition_range = periods.reach(cutoffs_df, "cut", 3)
        tail_df = make_clean_df(spark, series(closes, start=start, symbol=symbol))
        symbol_table.replace(
            partition_range, symbol_table.spliced(partition_range, cutoffs_df, tail_df)
        )

    periods = PeriodPartitioning(spark, str(tmp_path / "periods.json"))
    periods.start_at(table(spark, [(day("2024-01-15"),)], "date DATE"))
    symbol_table = SymbolTable(spark, str(tmp_path / "it's 100% mine"), 3, periods)
    bars = [
        row
        for name in "ABC"
        for row in series(range(5), start="2023-12-29", symbol=name)
    ]
    symbol_table.overwrite(make_clean_df(spark, bars))
    historical_files = set(Path(symbol_table.path).glob("*/period=0/part-*"))
    replace_tail("A", "2024-01-03", [30] * 70)
    replace_tail("A", "2024-01-04", [400])
    replace_tail("B", "2024-01-01", [])
    replace_tail("D", "2024-01-01", [7])

    actual = columns(spark.read.parquet(symbol_table.path), "symbol", "date")
    assert "".join(actual["symbol"]) == "AAAAABCCCCCD"
    assert actual["close"] == [0, 1, 2, 30, 400, 0, 0, 1, 2, 3, 4, 7]
    assert (
        historical_files
        == set(Path(symbol_table.path).glob("*/period=0/part-*"))
        != set()
    )
    for bucket in range(3):
        expected_df = symbol_table.read().filter(symbol_bucket(3) == bucket)
        assert_same_rows(symbol_table.read(full_partition_range([bucket])), expected_df)


def test_relative_path_resolves_against_working_directory(spark, tmp_path):
    symbol_table = SymbolTable(spark, os.path.relpath(tmp_path / "bars"), 2)
    symbol_table.overwrite(make_clean_df(spark, series([1, 2])))
    assert symbol_table.read().count() == 2 and list(
        tmp_path.glob("bars/bucket=*/*/*.parquet")
    )
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_materialise_writes_to_configured_checkpoint_dir(spark):
    (file,) = scratch.materialise(spark.range(0, 3, 1, 1), "test").inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_temporary_tables_removes_only_tables_created_in_its_scope(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(scratch.SHARED_FOLDER_SETTING, str(tmp_path))
    (tmp_path / "notes.txt").write_text("somebody else's")

    def list_saved_tables():
        return sorted(marker.parent.name for marker in tmp_path.rglob("_SUCCESS"))

    scratch.materialise(session.range(1), "before")
    with pytest.raises(ZeroDivisionError), scratch.temporary_tables(session):
        with scratch.temporary_tables(session):
            scratch.materialise(session.range(1), "inner")
        scratch.materialise(session.range(1), "outer")
        assert list_saved_tables() == ["before", "outer"]
        raise ZeroDivisionError
    scratch.materialise(session.range(1), "after")
    assert (
        list_saved_tables() == ["after", "before"] and (tmp_path / "notes.txt").exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
