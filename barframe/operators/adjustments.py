"""Price adjustments for splits and dividends."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from barframe.functions.windows import DAILY, Series
from barframe.schemas import PRICES


def with_adjustment_factor(clean_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Add ``factor``, the ratio of adjusted to unadjusted close.

    Missing or invalid ratios are forward-filled, then back-filled, and otherwise default to 1.
    """
    raw_factor = "IF(adj_close > 0 AND close > 0, try_divide(adj_close, close), NULL)"
    filled_factor = coalesce(
        series.so_far("last(factor, true)"),
        series.whole("first(factor, true)"),
        lit(1.0),
    )
    return clean_bars.withColumn("factor", expr(raw_factor)).withColumn(
        "factor", filled_factor
    )


def adjust_prices(
    clean_bars: DataFrame, min_change: float = 0.001, series: Series = DAILY
) -> DataFrame:
    """Scale the OHLC prices to the basis of the adjusted close.

    ``is_adjustment`` flags rows where the relative change in ``factor`` exceeds ``min_change``,
    a threshold that filters out rounding noise in the source data.
    """
    return (
        with_adjustment_factor(clean_bars, series)
        .withColumn("previous", series.previous("factor"))
        .selectExpr(
            *series.row_key,
            "factor",
            *[f"{price} * factor AS {price}" for price in PRICES],
            f"coalesce(abs(factor - previous) > {min_change} * previous, false) AS is_adjustment",
        )
    )
