"""Tests that writes to keyed stores are idempotent and independent of batch order."""

import pytest

from barframe.operators.cleaning import clean_bars
from barframe.plans.bar_stores import DownloadedHistoryStore, FirstBarStore
from barframe.plans.scoring import DirectionScorer
from barframe.sources.tables import read_table
from tests.builders import make_bar, make_clean_df, columns, day, series, table
from tests.comparison import assert_same_rows, run_reference_sql

pytestmark = pytest.mark.slow


def test_merge_inserts_new_dates_once_and_quarantines_invalid_rows(spark, tmp_path):
    store = FirstBarStore(spark, str(tmp_path))
    store.load(table(spark, [make_bar(5, "2024-01-02", None)], "raw_bars"))
    rows = [
        make_bar(1, "2024-01-02", 1),
        make_bar(2, "2024-01-03", 2),
        make_bar(3, "n/a", 3),
        make_bar(3, "n/a", 3),
    ]
    for _ in range(2):
        store.merge(table(spark, rows, "bar_updates"))
    stored = columns(store.read())
    assert (stored["origin"], stored["close"]) == (["history", "feed"], [None, 2])
    assert store.bars.changes(store.bars.revision()).count() == 0
    assert columns(store.set_aside.read())["reason"] == ["bad_date"]


def test_loading_downloads_is_order_independent(spark, odd_dir, tmp_path):
    store = DownloadedHistoryStore(spark, str(tmp_path))
    files_df = read_table(spark, odd_dir, "bar_files")
    for batch_filter in ("file_id % 2 = 0", "file_id % 2 = 1", "file_id < 15"):
        store.load(files_df.filter(batch_filter))
    assert_same_rows(store.read(), run_reference_sql("history_reload", odd_dir))
    assert store.read().filter("symbol = 'D'").count() == 0


def test_rescoring_backfills_outcomes_without_duplicates(spark, tmp_path):
    closes = [20 + step % 3 for step in range(53)]
    scorer = DirectionScorer(spark, str(tmp_path))
    scorer.fit(make_clean_df(spark, series(closes[:50])))
    scorer.score(make_clean_df(spark, series(closes[:52])))
    assert columns(scorer.read())["actual_up"] == [0, None]
    DirectionScorer(spark, str(tmp_path)).score(make_clean_df(spark, series(closes)))
    assert columns(scorer.read())["actual_up"] == [0, 1, None]
