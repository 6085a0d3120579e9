import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barframe.functions.windows import DAILY
from barframe.operators import features, intraday, signals, spikes, views
from barframe.operators.cleaning import clean_bars
from barframe.operators.exponential import ExponentialMean, with_exponential_means
from barframe.operators.labels import training_set, with_label
from barframe.schemas import BAR_COLUMNS, FEATURES
from tests.builders import (
    NOON,
    make_bar,
    make_clean_df,
    columns,
    series,
    table,
    weekdays,
)
from tests.comparison import assert_same_rows


def approx_list(*values):
    return pytest.approx(list(values), abs=1e-6)


def random_walk(length: int, seed: int = 0) -> list[float]:
    return (
        100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, length).cumsum())
    ).tolist()


def test_indicators_match_worked_example(spark):
    daily_prices = zip(
        weekdays(5), (11, 12, 15, 12, 13), (9, 10, 13, 10, 12), (10, 11, 13, 12, 12)
    )
    bars = [
        make_bar(n, str(date), close, volume=100 * n, high=high, low=low)
        for n, (date, high, low, close) in enumerate(daily_prices, start=1)
    ]
    actual = columns(
        make_clean_df(spark, bars)
        .withColumn("mean", DAILY.rolling_mean("close", 3))
        .transform(features.with_bollinger_bands, rows=3)
        .transform(features.with_ema, span=3)
        .transform(features.with_rsi, rows=3)
        .transform(features.with_average_true_range, rows=3)
        .transform(features.with_on_balance_volume)
        .transform(features.with_macd)
        .transform(with_label)
    )
    assert actual["mean"] == approx_list(None, None, 11.333333, 12, 12.333333)
    assert actual["std_3"] == approx_list(None, None, 1.527525, 1, 0.577350)
    assert actual["bb_upper"] == approx_list(None, None, 14.388384, 14, 13.488034)
    assert actual["bb_lower"] == approx_list(None, None, 8.278283, 10, 11.178633)
    assert actual["ema_3"] == approx_list(10, 10.666667, 12, 12, 12)
    assert actual["rsi_3"] == approx_list(None, None, None, 75, 66.666667)
    assert actual["true_range"] == [2, 2, 4, 3, 1]
    assert actual["atr_3"] == approx_list(None, None, 2.666667, 3, 2.666667)
    assert actual["obv"] == [None, 200, 500, 100, 100]
    assert actual["macd"] == approx_list(0, 0.022436, 0.090608, 0.083288, 0.077558)
    assert actual["macd_signal"] == approx_list(
        0, 0.012464, 0.044490, 0.057633, 0.063560
    )
    assert actual["target_up"] == [1, 1, 0, 0, 0]


@pytest.mark.parametrize("spans", [(9, 10, 12, 26), (1.5, 200)])
def test_exponential_means_match_pandas_across_blocks(spark, spans):
    closes = random_walk(12_000)
    means = {
        f"mean_{n}": ExponentialMean("close", span) for n, span in enumerate(spans)
    }
    clean_df = make_clean_df(spark, series(closes, start="1976-01-05"))
    actual = columns(with_exponential_means(clean_df, means))
    for name, mean in means.items():
        np.testing.assert_allclose(
            actual[name], pd.Series(closes).ewm(span=mean.span).mean(), 1e-12
        )


def test_long_rolling_means_require_full_non_null_window(spark):
    closes = pd.Series(random_walk(500)).mask(lambda values: values.index == 230)
    rows = zip(["A"] * 500, weekdays(500), closes.replace(np.nan, None))
    df = table(spark, rows, "symbol STRING, date DATE, close DOUBLE")
    actual = columns(
        df.withColumns({str(n): DAILY.rolling_mean("close", n) for n in (53, 200)})
    )
    for n in (53, 200):
        np.testing.assert_allclose(
            np.array(actual[str(n)], float), closes.rolling(n).mean(), 1e-12
        )


def test_rejects_invalid_window_lengths(spark):
    with pytest.raises(ValueError, match="span above 1"):
        features.with_ema(make_clean_df(spark, []), span=1)
    with pytest.raises(ValueError, match="at least one row"):
        DAILY.rolling_mean("close", 0)


def test_rsi_and_labels_for_rising_falling_and_flat_series(spark):
    closes_by_symbol = {
        "up": range(10, 50),
        "down": range(50, 10, -1),
        "flat": [7.1] * 40,
    }
    bars = [
        row
        for symbol, closes in closes_by_symbol.items()
        for row in series(closes, symbol=symbol)
    ]
    features_df = features.add_features(make_clean_df(spark, bars))
    assert features_df.columns == [*BAR_COLUMNS, *FEATURES]
    rsi = columns(features_df, "symbol", "date")["rsi_14"]
    assert rsi == [None] * 14 + [0] * 26 + [None] * 40 + [None] * 14 + [100] * 26
    training = columns(training_set(features_df), "symbol", "date")
    assert training["symbol"] == ["down"] * 11 + ["up"] * 11
    assert training["target_up"] == [0] * 11 + [1] * 10 + [0]
    assert training_set(features_df, unknown=None).count() == 20


@pytest.mark.parametrize("close", [2_500_000.0, 9_876_543.21])
def test_flat_series_emits_no_signals_at_high_prices(spark, close):
    features_df = features.add_features(make_clean_df(spark, series([close] * 1500)))
    assert features_df.where(
        "macd != 0 OR macd_signal != 0 OR ema_10 != close"
    ).isEmpty()
    assert signals.signal_events(features_df).isEmpty()


def test_preserves_input_columns_that_collide_with_intermediate_names(spark):
    clean_df = make_clean_df(spark, series(random_walk(40)))
    colliding_names = ["position", "gain", "close_diff", "ema_12", "std_20", "_row"]
    extra_exprs = [f"'mine' AS {name}" for name in colliding_names]
    features_df = features.add_features(
        clean_df.selectExpr("*", *extra_exprs, "0 AS rsi_14")
    )
    assert_same_rows(
        features_df,
        features.add_features(clean_df).selectExpr(
            *BAR_COLUMNS, *extra_exprs, *FEATURES
        ),
    )


def test_training_set_drops_gap_filled_days_only_when_adj_close_column_exists(spark):
    raw_df = table(
        spark, [row for row in series(range(10, 50)) if row["seq"] != 34], "raw_bars"
    )
    features_df = features.add_features(clean_bars(raw_df))
    assert (
        views.daily_trend(features_df).count(),
        training_set(features_df).count(),
    ) == (11, 10)
    assert (
        training_set(
            features.add_features(clean_bars(raw_df.drop("adj_close")))
        ).count()
        == 11
    )


@pytest.mark.parametrize(
    ("ranges", "threshold", "flags"),
    [
        ([1, 1, 1, 1, 1, 10], 9.848469, 1),
        ([1, 1, 1, 1, 10], 10.849845, 0),
        ([3], None, 0),
    ],
)
def test_spike_threshold(spark, ranges, threshold, flags):
    rows = [("A", date, value) for date, value in zip(weekdays(len(ranges)), ranges)]
    df = table(spark, rows, "symbol STRING, date DATE, volatility_abs DOUBLE")
    actual = columns(spikes.with_spike_flag(df))
    assert actual["threshold"][:1] == approx_list(threshold)
    assert actual["is_spike"] == [False] * (len(ranges) - flags) + [True] * flags


def test_rsi_zone_boundaries_are_neutral(spark):
    rows = [("A", date, rsi) for date, rsi in zip(weekdays(4), (29.9, 30, 70, 70.1))]
    zones_df = views.rsi_zones(
        table(spark, rows, "symbol STRING, date DATE, rsi_14 DOUBLE")
    )
    assert columns(zones_df)["zone"] == ["oversold", "neutral", "neutral", "overbought"]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(0.01, 1e4), min_size=31, max_size=60))
def test_features_are_bounded_and_independent_of_other_symbols(spark, closes):
    single_symbol = features.add_features(
        make_clean_df(spark, series(closes))
    ).toArrow()
    mixed_bars = (
        series(random_walk(80), symbol="B", start="2023-12-11") + series(closes)[::-1]
    )
    multi_symbol = features.add_features(
        make_clean_df(spark, mixed_bars).repartition(5)
    ).toArrow()
    assert_same_rows(
        multi_symbol.filter(np.array(multi_symbol["symbol"]) == "A"), single_symbol
    )

    pdf = single_symbol.to_pandas().sort_values("date")
    assert pdf.rsi_14.dropna().between(0, 100).all()
    assert pdf.ema_10.between(
        pdf.close.cummin() - 1e-9, pdf.close.cummax() + 1e-9
    ).all()
    assert not (pdf.bb_lower > pdf.bb_upper).any()


@pytest.mark.parametrize("block_rows", [300, 2000])
def test_blockwise_indicators_match_full_series_computation(spark, block_rows):
    rows = [
        make_bar(
            n,
            None,
            close,
            volume=n + 1,
            bar_time=NOON + datetime.timedelta(seconds=0.7 * n),
        )
        for n, close in enumerate(random_walk(6000))
    ]
    bars_df = table(spark, rows, "intraday_bars")
    expected_df = features.with_indicators(bars_df, intraday.INTRADAY).selectExpr(
        "seq", "symbol", "seq + 1 AS bar_no", "close", *intraday.INTRADAY_INDICATORS
    )
    assert_same_rows(intraday.bar_indicators(bars_df, block_rows), expected_df)
