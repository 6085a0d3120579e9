"""Tests that approximate results stay within their stated error bounds."""

import math

import numpy as np
import pytest

from barframe.queries import market, profiling
from tests.comparison import run_reference_sql

pytestmark = pytest.mark.slow


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_quantile(
    estimate: float, sorted_values: np.ndarray, quantile: float, error: float
) -> None:
    min_rank = max(math.floor((quantile - error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + error) * len(sorted_values)) + 1, len(sorted_values)
    )
    assert (
        sorted_values[min_rank - 1] - 1e-8
        <= estimate
        <= sorted_values[max_rank - 1] + 1e-8
    )


def test_feature_quantiles(spark, data_dir):
    features_pdf = run_reference_sql("feature_values", data_dir).to_pandas().dropna()
    sorted_values = {
        name: np.sort(values) for name, values in features_pdf.groupby("feature").value
    }
    estimates = profiling.feature_quantiles(spark, data_dir).collect()
    assert (
        len({(row.feature, row.pct) for row in estimates}) == len(estimates) == 25 * 7
    )
    for row in estimates:
        assert row.value_count == len(sorted_values[row.feature])
        assert_is_quantile(
            row.estimate, sorted_values[row.feature], row.pct / 100, 0.001
        )


def test_weekly_volume_distribution(spark, data_dir):
    weekly_pdf = run_reference_sql("exchange_weeks", data_dir).to_pandas(
        date_as_object=False
    )
    groups = dict(
        list(weekly_pdf.groupby(["exchange_code", weekly_pdf.date.dt.year]).volume_sum)
    )
    estimates = market.weekly_volume_distribution(spark, data_dir).collect()
    assert sorted((row.exchange_code, row.year) for row in estimates) == sorted(groups)
    for row in estimates:
        sorted_volumes = np.sort(groups[row.exchange_code, row.year])
        assert (row.week_count, row.max_volume) == (
            len(sorted_volumes),
            sorted_volumes[-1],
        )
        for pct in (25, 50, 75, 95):
            assert_is_quantile(row[f"p{pct}"], sorted_volumes, pct / 100, 0.005)


def test_distinct_estimates(spark, data_dir):
    bars_pdf = run_reference_sql("dedupe_first", data_dir).to_pandas()
    dates = bars_pdf.date.astype(str)
    periods = dict(
        [
            ("all", bars_pdf),
            *bars_pdf.groupby(dates.str[:4]),
            *bars_pdf.groupby(dates.str[:7]),
        ]
    )
    estimates = profiling.raw_distinct_estimates(spark, data_dir).collect()
    assert sorted(row.period_label for row in estimates) == sorted(periods)
    for row in estimates:
        period_pdf = periods[row.period_label]
        assert row.row_count == period_pdf.copies.sum()
        assert row.symbol_estimate == pytest.approx(
            period_pdf.symbol.nunique(), rel=0.05, abs=2
        )
        assert row.bar_estimate == pytest.approx(len(period_pdf), rel=0.05, abs=2)


def test_similar_price_shapes(spark, data_dir):
    clean_pdf = (
        run_reference_sql("clean_bars", data_dir).to_pandas().sort_values("date")
    )
    recent_closes = {
        symbol: closes.to_numpy()[-30:]
        for symbol, closes in clean_pdf.groupby("symbol").close
    }
    shapes = {
        symbol: (closes - closes.mean()) / closes.std(ddof=1)
        for symbol, closes in recent_closes.items()
        if len(closes) == 30 and np.ptp(closes) > 0
    }
    points = np.stack(list(shapes.values()))
    actual_pdf = (
        market.similar_price_shapes(spark, data_dir).toPandas().sort_values("place")
    )
    assert set(actual_pdf.symbol) == set(shapes)
    true_neighbour_count = 0
    for symbol, matches in actual_pdf.groupby("symbol"):
        exact_distances = [
            np.linalg.norm(shapes[symbol] - shapes[other])
            for other in matches.neighbour
        ]
        np.testing.assert_allclose(matches.distance, exact_distances, atol=1e-6)
        assert (
            list(matches.place) == [1, 2, 3, 4, 5]
            and matches.distance.is_monotonic_increasing
        )
        assert len({symbol, *matches.neighbour}) == 6
        kth_distance = np.sort(np.linalg.norm(points - shapes[symbol], axis=1))[5]
        true_neighbour_count += (matches.distance <= kth_distance + 1e-6).sum()
    assert true_neighbour_count >= 0.95 * len(actual_pdf)
