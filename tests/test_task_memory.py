"""Tests for task memory use. Each sort buffers a task's rows, so jobs sort before widening them."""

import pyarrow.parquet as pq
import pytest

from barframe.models.volatility import with_range_windows
from barframe.operators.exponential import (
    ExponentialMean,
    assign_blocks,
    with_exponential_means,
)
from barframe.operators.features import add_features, with_volatility
from barframe.operators.labels import training_set, with_next_close
from barframe.plans.stages import save_raw
from barframe.plans.warehouse import Warehouse
from tests.builders import make_clean_df, series, write_data_folder
from tests.comparison import assert_same_rows

BOLLINGER_PLAN_FRAGMENT = "stddev_samp(close"
CLOSES = [20 + step % 4 for step in range(40)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("bars"))
    bars = series(CLOSES)
    write_data_folder(folder, raw_bars=bars[:39], bar_updates=bars[39:])
    return folder


@pytest.mark.parametrize(("unknown", "row_count"), [(0, 22), (None, 20)])
def test_precomputing_next_close_gives_same_training_set(spark, unknown, row_count):
    clean_df = make_clean_df(spark, series(CLOSES) + series(CLOSES[::-1], symbol="B"))
    actual = training_set(
        add_features(with_next_close(clean_df)), unknown=unknown
    ).toArrow()
    assert actual.num_rows == row_count
    assert_same_rows(actual, training_set(add_features(clean_df), unknown=unknown))


@pytest.mark.parametrize("span", [2, 200])
def test_exponential_mean_rejects_block_size_that_overflows_or_truncates_history(
    spark, span
):
    df, blocks = assign_blocks(make_clean_df(spark, series(CLOSES)), 1000)
    with pytest.raises(ValueError, match="do not suit mean"):
        with_exponential_means(
            df, {"mean": ExponentialMean("close", span)}, series=blocks
        )


def test_precomputing_range_windows_gives_same_result(spark):
    bars = series(CLOSES)
    bars[35]["high"] += 10
    clean_df = make_clean_df(spark, bars)
    expected_df = with_range_windows(add_features(clean_df))
    precomputed_df = with_range_windows(
        add_features(with_range_windows(with_volatility(clean_df)))
    )
    assert_same_rows(precomputed_df.select(expected_df.columns), expected_df)


def test_save_raw_splits_long_history_into_bounded_row_groups(spark, tmp_path):
    history_df = spark.range(0, 600_000, 1, 1).selectExpr("id AS seq", "'A' AS symbol")
    save_raw(Warehouse(spark, str(tmp_path), 3), history_df)
    file_metadata = [pq.read_metadata(file) for file in tmp_path.rglob("part-*")]
    row_group_sizes = [
        meta.row_group(i).num_rows
        for meta in file_metadata
        for i in range(meta.num_row_groups)
    ]
    assert sum(row_group_sizes) == 600_000 and max(row_group_sizes) <= 250_000
