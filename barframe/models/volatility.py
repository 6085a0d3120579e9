"""Forecasts of the next day's price range."""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from barframe.functions.windows import DAILY, Series
from barframe.models.evaluation import save_with_report
from barframe.models.logistic import bounded, fit_logistic, with_predictors
from barframe.operators.spikes import with_trailing_spike_flag
from barframe.schemas import BAR_KEY
from barframe.sources.scratch import materialise

# A predictor is treated as constant below this standard deviation, and two predictors as collinear
# above this squared correlation. In either case the least-squares weights would be unstable.
_MIN_STDDEV = 1e-6
_MAX_SHARED_VARIANCE = 0.9999

_RANGE_WINDOWS_COLUMN = "_range_windows"


def _log_ratio_to_threshold(value: str) -> str:
    return bounded(
        f"ln(greatest(try_divide({value}, next_threshold), 0) + 0.05)", limit=3
    )


# The next day's threshold only uses data up to today, so it does not leak future data.
SPIKE_PREDICTORS = {
    "range_today": _log_ratio_to_threshold("volatility_abs"),
    "range_of_3_days": _log_ratio_to_threshold("range_3"),
    "range_of_10_days": _log_ratio_to_threshold("range_10"),
    "true_range_of_14_days": _log_ratio_to_threshold("atr_14"),
    "move_today": _log_ratio_to_threshold("abs(close - lag_close_1d)"),
    "relative_volume": bounded("ln(try_divide(volume, ma_vol_7d))"),
}


def with_range_windows(ranges: DataFrame) -> DataFrame:
    """Add the windowed range values that :func:`spike_risk` needs, as one internal struct column.

    Calling this before the features are added avoids an extra sort of wide rows in each task.
    It is a no-op if the column already exists.
    """
    if _RANGE_WINDOWS_COLUMN in ranges.columns:
        return ranges
    windows = struct(
        DAILY.following("bigint(is_trailing_spike)").alias("next_spike"),
        DAILY.following("trailing_threshold").alias("next_threshold"),
        DAILY.rolling_mean("volatility_abs", 3).alias("range_3"),
        DAILY.rolling_mean("volatility_abs", 10).alias("range_10"),
    )
    return with_trailing_spike_flag(ranges).select(
        *ranges.columns, windows.alias(_RANGE_WINDOWS_COLUMN)
    )


def spike_risk(
    features: DataFrame, held_out_from: datetime.date, folder: str
) -> DataFrame:
    """Train a classifier for next-day spikes over the trailing threshold and score held-out days.

    The model, the scores and their metrics are saved under ``folder``.
    """
    columns = [name for name in features.columns if name != _RANGE_WINDOWS_COLUMN]
    labelled_days = (
        with_range_windows(features)
        .select(*columns, f"{_RANGE_WINDOWS_COLUMN}.*")
        .dropna(subset=[*columns, "next_spike"])
    )
    samples = materialise(
        with_predictors(labelled_days, SPIKE_PREDICTORS, *BAR_KEY, "next_spike"),
        "spike-samples",
    )
    is_held_out = expr(f"date >= DATE '{held_out_from}'")
    model = fit_logistic(
        samples.filter(~is_held_out), SPIKE_PREDICTORS, "next_spike", penalty=1e-4
    )
    model.save(features.sparkSession, f"{folder}/model.json")
    scored = samples.filter(is_held_out).select(
        *BAR_KEY, "next_spike", model.probability().alias("p_spike")
    )
    return save_with_report(scored, folder, "next_spike", "p_spike")


def range_forecast(
    features: DataFrame, min_samples: int = 30, series: Series = DAILY
) -> DataFrame:
    """Fit a per-series OLS regression of the next day's range on today's range and ``atr_14``.

    Samples are traded days followed by a traded day. With two predictors the normal equations
    have a closed form in the covariances, so all series are fitted at once by window aggregates.
    """
    is_sample = "atr_14 IS NOT NULL AND volume > 0 AND next_volume > 0"
    samples = features.withColumns(
        {
            "tomorrow": series.following("volatility_abs"),
            "next_volume": series.following("volume"),
        }
    ).selectExpr(
        *series.row_key,
        "volatility_abs",
        "atr_14",
        f"IF({is_sample}, volatility_abs, NULL) AS r",
        f"IF({is_sample}, atr_14, NULL) AS a",
        f"IF({is_sample}, tomorrow, NULL) AS y",
    )
    covariances = {
        pair: series.whole(f"covar_samp({pair[0]}, {pair[1]})")
        for pair in ("rr", "aa", "ra", "ry", "ay")
    }
    is_solvable = f"least(rr, aa) >= {_MIN_STDDEV**2} AND ra * ra <= {_MAX_SHARED_VARIANCE} * rr * aa"
    fitted = (
        samples.withColumns(covariances)
        .selectExpr("*", f"IF({is_solvable}, rr * aa - ra * ra, NULL) AS determinant")
        .selectExpr(
            "*",
            "(ry * aa - ay * ra) / determinant AS range_weight",
            "(ay * rr - ry * ra) / determinant AS atr_weight",
        )
        .selectExpr(
            "*", "range_weight * volatility_abs + atr_weight * atr_14 AS explained"
        )
    )
    return (
        fitted.groupBy(*series.keys)
        .agg(
            expr("count(y) AS sample_count"),
            expr("avg(y - explained) AS intercept"),
            expr("max(range_weight) AS range_weight"),
            expr("max(atr_weight) AS atr_weight"),
            expr("stddev_pop(y - explained) AS rmse"),
            expr(
                f"avg(y - explained) + max_by(explained, {series.time}) AS next_range"
            ),
        )
        .filter(f"sample_count >= {min_samples}")
    )
