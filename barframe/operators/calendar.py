"""Align bars to the Monday-to-Friday business calendar and fill the gaps.

All functions expect at most one bar per series and date. Weekend bars extend a series' date range
but contribute no rows or prices.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, date_from_unix_date, expr

from barframe.functions.dates import (
    business_day_from_number,
    business_day_number,
    is_business_day,
)
from barframe.functions.windows import DAILY, Series
from barframe.schemas import PRICES


def date_bounds(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Return the ``first_date`` and ``last_date`` of each series."""
    return bars.groupBy(*series.keys).agg(
        F.min(series.time).alias("first_date"), F.max(series.time).alias("last_date")
    )


def generate_business_days(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Generate one row per series and business day, from the first bar to the last."""
    days = expr(
        "explode(sequence(unix_date(first_date), unix_date(last_date))) AS _day"
    )
    return (
        date_bounds(bars, series)
        .select(*series.keys, days)
        .select(*series.keys, date_from_unix_date("_day").alias(series.time))
        .filter(is_business_day(series.time))
    )


def align_to_calendar(bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Reindex each series to its business days, with null values on days that have no bar.

    Adds ``day_index``, the zero-based position within the series, and ``has_bar``.
    """
    time_col = series.time
    value_cols = [name for name in bars.columns if name not in series.row_key]
    # Each bar generates the rows after the previous bar, up to and including its own date.
    intervals = bars.withColumns(
        {
            "_day": business_day_number(time_col),
            "_on_calendar": is_business_day(time_col),
        }
    ).withColumn(
        "_after", coalesce(series.previous("_day"), expr("_day - int(_on_calendar)"))
    )
    days = (
        intervals.withColumn("_origin", series.whole("min(_after)"))
        .filter("_day > _after")
        .selectExpr("*", "explode(sequence(_after + 1, _day)) AS _slot")
        .selectExpr("*", "_on_calendar AND _slot = _day AS has_bar")
        .withColumn(time_col, business_day_from_number("_slot"))
    )
    return days.selectExpr(
        *series.row_key,
        "_slot - _origin - 1 AS day_index",
        "has_bar",
        *[f"IF(has_bar, `{name}`, NULL) AS `{name}`" for name in value_cols],
    )


def fill_volume(days: DataFrame, value: float = 0.0) -> DataFrame:
    """Replace null volumes in a calendar-aligned table with ``value``."""
    return days.fillna({"volume": value})


def drop_unpriced(days: DataFrame) -> DataFrame:
    """Drop days that still lack prices after interpolation, i.e. those before the first bar."""
    return days.dropna(subset=["open", "close"])


def fill_calendar(
    bars: DataFrame, series: Series = DAILY, last_days: int | None = None
) -> DataFrame:
    """Turn valid bars into a gap-free business-day series.

    Missing days get volume 0, prices linearly interpolated by row position between the nearest
    bars, and null in every other column. Prices are forward-filled after the last weekday bar.
    With ``last_days``, only that many days at the end of each series are produced.

    This is equivalent to aligning, interpolating, filling the volume and dropping unpriced days.
    Here each bar generates the rows up to the next bar, which needs a single sort and no join
    with a calendar table.
    """
    time_col = series.time
    price_cols = [name for name in PRICES if name in bars.columns]
    intervals = (
        bars.withColumn("_day", business_day_number(time_col))
        .withColumn("_end", series.whole("max(_day + 1)"))
        .filter(is_business_day(time_col))
        .withColumns(
            {f"_next_{name}": series.following(name) for name in ("_day", *price_cols)}
        )
        .selectExpr("*", "coalesce(_next__day, _end) - _day AS _span")
    )
    start_offset = "0"
    if last_days is not None:
        start_offset = f"greatest(0, _end - {last_days} - _day)"
        intervals = intervals.filter(f"{start_offset} < _span")
    return (
        intervals.selectExpr(
            "*", f"explode(sequence({start_offset}, _span - 1)) AS _step"
        )
        .withColumn(time_col, business_day_from_number("_day + _step"))
        .selectExpr(
            *[f"{_fill_value_sql(name, series)} AS `{name}`" for name in bars.columns]
        )
    )


def _fill_value_sql(name: str, series: Series) -> str:
    """Build the SQL expression for a column's value ``_step`` business days after a bar."""
    if name in series.row_key:
        return f"`{name}`"
    if name in PRICES:
        fill_expr = (
            f"coalesce({name} + (_next_{name} - {name}) / _span * _step, {name})"
        )
    else:
        fill_expr = "0" if name == "volume" else "NULL"
    return f"IF(_step = 0, `{name}`, {fill_expr})"
