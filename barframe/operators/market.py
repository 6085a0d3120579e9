"""Cross-symbol reports by exchange, by sector and for the whole market.

Exchange and sector are skewed keys: a single value may cover most symbols. Every report therefore
aggregates or ranks map-side before shuffling on them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, desc, expr, row_number

from barframe.functions.dates import is_business_day
from barframe.functions.indicators import OVERBOUGHT, OVERSOLD
from barframe.functions.numbers import exceeds, falls_below
from barframe.functions.windows import DAILY, Series
from barframe.operators.cleaning import filter_traded
from barframe.operators.instruments import with_attribute
from barframe.operators.medians import aggregate_with_median
from barframe.operators.spikes import with_spike_flag
from barframe.operators.trends import is_above_trend, with_crossover
from barframe.sources.scratch import materialise

VOLUME_PERCENTILES = (25, 50, 75, 95)


def breadth(features: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute market breadth per exchange and day.

    Counts the traded symbols that advanced, declined, closed above trend, were overbought or
    oversold, or spiked, and adds the cumulative advance-decline line.
    """
    conditions = {
        "advancers": exceeds("close", "lag_close_1d"),
        "decliners": falls_below("close", "lag_close_1d"),
        "above_trend": is_above_trend(),
        "overbought": exceeds("rsi_14", OVERBOUGHT),
        "oversold": falls_below("rsi_14", OVERSOLD),
        "spike_count": expr("is_spike"),
    }
    exchange_series = Series(("exchange_code",))
    return (
        with_attribute(
            filter_traded(with_spike_flag(features)), instruments, "exchange_code"
        )
        .groupBy(*exchange_series.row_key)
        .agg(
            expr("count(*) AS symbol_count"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .withColumn(
            "advance_decline_line", exchange_series.so_far("sum(advancers - decliners)")
        )
    )


def volume_leaders(
    weekly: DataFrame, instruments: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` symbols by volume per exchange and week, with their volume share."""
    group_keys = ["exchange_code", "date"]
    traded = with_attribute(
        weekly.filter("volume_sum > 0"), instruments, "exchange_code"
    )
    totals = traded.groupBy(*group_keys).agg(expr("sum(volume_sum) AS total"))
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("volume_sum"), "symbol")
    # Spark pushes the rank limit down to each task, before the shuffle.
    return (
        traded.withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .join(totals, group_keys)
        .selectExpr(
            *group_keys,
            "place",
            "symbol",
            "volume_sum",
            "volume_sum / total AS volume_share",
        )
    )


def volume_distribution(
    weekly: DataFrame, instruments: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate weekly volume quantiles per exchange and year, to ``1 / accuracy`` rank error."""
    fractions = ", ".join(str(pct / 100) for pct in VOLUME_PERCENTILES)
    sketch = f"percentile_approx(volume_sum, array({fractions}), {accuracy})"
    return (
        with_attribute(weekly, instruments, "exchange_code")
        .groupBy("exchange_code", expr("year(date) AS year"))
        .agg(
            expr("count(*) AS week_count"),
            expr("max(volume_sum) AS max_volume"),
            *[
                expr(f"{sketch}[{i}] AS p{pct}")
                for i, pct in enumerate(VOLUME_PERCENTILES)
            ],
        )
    )


def volume_seasonality(
    bars: DataFrame, instruments: DataFrame, edge_days: int = 3
) -> DataFrame:
    """Aggregate volume by exchange, weekday and part of the month.

    Relative volume is measured against the symbol's mean daily volume for the year. Only traded
    business days are included, so ``bars`` may be either valid or clean bars.
    """
    month_part = f"""CASE WHEN day(date) <= {edge_days} THEN 'start'
                          WHEN datediff(last_day(date), date) < {edge_days} THEN 'end'
                          ELSE 'middle' END"""
    # Pre-aggregate to shuffle at most 15 rows per symbol and year instead of one per day.
    bucket_totals = (
        filter_traded(bars)
        .filter(is_business_day())
        .groupBy(
            "symbol",
            expr("year(date) AS year"),
            expr("weekday(date) AS weekday"),
            expr(f"{month_part} AS month_part"),
        )
        .agg(expr("count(*) AS days"), expr("sum(volume) AS volume"))
    )
    year_window = Window.partitionBy("symbol", "year")
    return (
        bucket_totals.withColumn(
            "usual_volume",
            F.sum("volume").over(year_window) / F.sum("days").over(year_window),
        )
        .transform(with_attribute, instruments, "exchange_code")
        .groupBy("exchange_code", "weekday", "month_part")
        .agg(
            expr("sum(days) AS day_count"),
            expr("sum(volume) AS volume_sum"),
            expr("sum(volume / usual_volume) / sum(days) AS mean_relative_volume"),
        )
    )


def sector_returns(monthly: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute monthly volume, mean return and exact median return per sector and market-wide."""
    returns = (
        monthly.withColumn("previous", DAILY.previous("close_last"))
        .transform(with_attribute, instruments, "sector")
        .selectExpr(
            "stack(2, 'sector', sector, 'market', 'all') AS (scope, sector)",
            "date",
            "volume_sum",
            "IF(previous > 0, try_divide(close_last, previous) - 1, NULL) AS return",
        )
    )
    return aggregate_with_median(
        returns,
        ("scope", "sector", "date"),
        "return",
        expr("count(*) AS symbol_count"),
        expr("sum(volume_sum) AS volume_sum"),
        expr("avg(return) AS mean_return"),
    )


def latest_screen(features: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return each symbol's latest values, last crossover, last spike and staleness in days."""
    crossover_date = "IF(direction IS NULL, NULL, date)"
    latest = materialise(
        with_crossover(with_spike_flag(features))
        .groupBy("symbol")
        .agg(
            expr("max(date) AS date"),
            expr("max_by(close, date) AS close"),
            expr("max_by(ma_close_30d, date) AS ma_close_30d"),
            expr("max_by(rsi_14, date) AS rsi_14"),
            expr(f"max({crossover_date}) AS last_crossover_date"),
            expr(f"max_by(is_above, {crossover_date}) AS crossed_up"),
            expr("max(IF(is_spike, date, NULL)) AS last_spike_date"),
        ),
        "latest-rows",
    )
    return (
        latest.withColumn("newest_date", latest.agg(F.max("date")).scalar())
        .join(instruments, "symbol", "left")
        .selectExpr(
            "symbol",
            "instrument_name",
            "sector",
            "date",
            "datediff(newest_date, date) AS days_stale",
            "close",
            "ma_close_30d",
            "rsi_14",
            "last_crossover_date",
            "CASE crossed_up WHEN true THEN 'up' WHEN false THEN 'down' END AS last_direction",
            "last_spike_date",
        )
    )
