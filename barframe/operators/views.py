"""The four analytical views over the feature table, and the reports derived from them."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.dates import month_end, week_end
from barframe.functions.indicators import OVERBOUGHT, OVERSOLD, rsi_zone
from barframe.functions.windows import DAILY, Series
from barframe.operators.labels import drop_rows_with_nulls
from barframe.operators.spikes import with_spike_flag

_PERIOD_ENDS = {"week": week_end, "month": month_end}


def resample(
    rows: DataFrame,
    period: str,
    aggregations: Mapping[str, tuple[str, ...]],
    series: Series = DAILY,
) -> DataFrame:
    """Aggregate each series by ``week`` or ``month``, dated by the period's last calendar day.

    ``aggregations`` maps each column to the SQL aggregate functions to apply, and each result is
    named ``<column>_<function>``. ``first`` and ``last`` are ordered by time and ignore nulls.
    """
    time_col = series.time

    def build_agg_expr(column: str, function: str) -> str:
        if function in ("first", "last"):
            sql_function = "min_by" if function == "first" else "max_by"
            return f"{sql_function}({column}, IF({column} IS NULL, NULL, {time_col}))"
        return f"{function}({column})"

    return rows.groupBy(
        *series.keys, _PERIOD_ENDS[period](time_col).alias(time_col)
    ).agg(
        *[
            expr(f"{build_agg_expr(column, function)} AS {column}_{function}")
            for column, functions in aggregations.items()
            for function in functions
        ]
    )


def daily_trend(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the close, its 30-row moving average and the RSI, dropping rows with nulls."""
    return drop_rows_with_nulls(
        features.selectExpr(*series.row_key, "close", "ma_close_30d", "rsi_14")
    )


def volatility_spikes(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return each day's price range and spike flag."""
    flagged = with_spike_flag(features, series=series)
    return flagged.selectExpr(*series.row_key, "volatility_abs", "is_spike")


def weekly_summary(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the first, last and mean close, total volume and maximum range of each week."""
    aggregations = {
        "close": ("first", "last", "mean"),
        "volume": ("sum",),
        "volatility_abs": ("max",),
    }
    return resample(features, "week", aggregations, series)


def monthly_summary(features: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the first, last and mean close and total volume of each month."""
    aggregations = {"close": ("first", "last", "mean"), "volume": ("sum",)}
    return resample(features, "month", aggregations, series)


VIEWS: dict[str, Callable[..., DataFrame]] = {
    "daily_trend": daily_trend,
    "volatility_spikes": volatility_spikes,
    "weekly_summary": weekly_summary,
    "monthly_summary": monthly_summary,
}


def weekly_volume(clean: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return each week's total volume, number of traded days and week-over-week volume ratio."""
    flagged = clean.selectExpr("*", "int(volume > 0) AS traded")
    return (
        resample(flagged, "week", {"volume": ("sum",), "traded": ("sum",)}, series)
        .withColumn("previous_volume", series.previous("volume_sum"))
        .selectExpr(
            *series.row_key,
            "volume_sum",
            "int(traded_sum) AS traded_days",
            "try_divide(volume_sum, previous_volume) AS volume_ratio",
        )
    )


def rsi_zones(
    trend: DataFrame,
    oversold: float = OVERSOLD,
    overbought: float = OVERBOUGHT,
    series: Series = DAILY,
) -> DataFrame:
    """Classify each day of the trend view as overbought, oversold or neutral."""
    zone = rsi_zone("rsi_14", oversold, overbought)
    return trend.select(*series.row_key, "rsi_14", zone.alias("zone"))
