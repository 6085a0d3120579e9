"""Queries that expose the individual steps of cleaning raw bars."""

from pyspark.sql import DataFrame, SparkSession

from barframe.operators import calendar, cleaning, interpolation, intraday
from barframe.operators.adjustments import adjust_prices
from barframe.queries import inputs
from barframe.schemas import BAR_COLUMNS, BAR_KEY, MEASURES, PRICES
from barframe.sources.tables import read_table


def trading_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's date string and the trading date parsed from it."""
    raw_df = read_table(spark, data_dir, "raw_bars")
    return cleaning.with_trading_date(
        raw_df.selectExpr("seq", "symbol", "date AS date_text", "date")
    )


def cast_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw row's measures to finite doubles or nulls."""
    return cleaning.cast_measures(read_table(spark, data_dir, "raw_bars")).drop("date")


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first row received per symbol and date, valid or not, with a count of copies."""
    parsed_df = cleaning.parse_raw_bars(read_table(spark, data_dir, "raw_bars"))
    deduped_df = cleaning.deduplicate_by_arrival(parsed_df, copies="copies")
    return deduped_df.selectExpr(*BAR_KEY, "seq", "copies", *MEASURES)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated bars that have all four prices and a volume."""
    return cleaning.drop_incomplete(dedupe_first(spark, data_dir)).selectExpr(
        *BAR_COLUMNS
    )


def keep_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid bars: deduplicated, complete and with a positive volume."""
    return cleaning.filter_traded(drop_incomplete(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates of each symbol's first and last valid bar."""
    return calendar.date_bounds(inputs.valid(spark, data_dir))


def business_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate every weekday between each symbol's first and last valid bar."""
    return calendar.generate_business_days(inputs.valid(spark, data_dir))


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid bars to the business-day calendar with a day index, leaving gaps unfilled."""
    aligned_df = calendar.align_to_calendar(inputs.valid(spark, data_dir))
    return aligned_df.selectExpr(*BAR_KEY, "day_index", "has_bar", "close", "volume")


def fill_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume for each business day, filling days without a bar with 0."""
    aligned_df = calendar.align_to_calendar(inputs.valid(spark, data_dir))
    return calendar.fill_volume(aligned_df).selectExpr(*BAR_KEY, "has_bar", "volume")


def drop_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business days that have prices after interpolation."""
    interpolated_df = interpolation.interpolate(
        calendar.align_to_calendar(inputs.valid(spark, data_dir))
    )
    return calendar.drop_unpriced(interpolated_df).selectExpr(
        *BAR_KEY, "has_bar", *PRICES
    )


def interpolate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing adjusted closes and tag each value with its fill method."""
    tagged_df = inputs.clean(spark, data_dir).withColumn(
        "kind", interpolation.fill_kind("adj_close")
    )
    return interpolation.interpolate(tagged_df, ["adj_close"]).selectExpr(
        *BAR_KEY, "adj_close AS adj_close_filled", "kind AS fill_kind"
    )


def adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale OHLC prices to the adjusted close and flag split and dividend dates."""
    return adjust_prices(inputs.clean(spark, data_dir))


def intraday_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate intraday bars into daily bars by each exchange's local trading date."""
    intraday_df = read_table(spark, data_dir, "intraday_bars")
    return intraday.daily_bars(intraday_df, inputs.time_zones(spark, data_dir))
