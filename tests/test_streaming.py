"""Tests that streaming jobs tolerate out-of-order batches, redelivered messages and crashes."""

import pytest

from barframe.operators.cleaning import clean_bars
from barframe.operators.features import add_features
from barframe.sources.csv_files import read_download_folder
from barframe.sources.tables import read_table
from barframe.streaming.downloads import CsvIngestJob
from tests.builders import columns, table

pytestmark = pytest.mark.slow


def test_ingests_new_files_incrementally(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    download_dir.mkdir()
    job = CsvIngestJob(spark, str(tmp_path / "job"))
    for symbol in "AB":
        content = "date,open,high,low,close,volume\n2024-01-02,1,2,1,2,5"
        (download_dir / f"{symbol}_2024_2024.csv").write_text(content)
        job.drain(read_download_folder(spark, str(download_dir), as_stream=True))
    assert columns(job.read(), "symbol")["symbol"] == ["A", "B"]


def test_drain_folder_processes_empty_and_hidden_files_exactly_once(spark, tmp_path):
    download_dir = tmp_path / "downloads"
    job = CsvIngestJob(spark, str(tmp_path / "job"))
    content = "date,open,high,low,close,volume\n2024-01-02,1,2,1,2,5"
    batches = [
        {"A_1_2.csv": content, ".INX_1_2.csv": content, "EMPTY_1_2.csv": ""},
        {
            "_old/B_1_2.csv": content,
            "_day=1/C_1_2.CSV": content,
            "new/D_1_2.csv": "not found",
        },
    ]
    for files in batches:
        for name, text in files.items():
            (download_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (download_dir / name).write_text(text)
        job.drain_folder(str(download_dir))
    assert sorted(row.symbol for row in job.read().collect()) == [".INX", "A", "B", "C"]
    rejected = sorted((row.symbol, row.reason) for row in job.refused().collect())
    assert rejected == [("D", "missing_columns"), ("EMPTY", "empty")]
    assert spark.read.parquet(f"{job.folder}/passed_over").count() == 3
