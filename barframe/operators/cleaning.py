"""Clean raw bars into one valid, gap-free business-day series per symbol.

Step order affects the result. Deduplication runs before validation, so a day whose first record is
invalid is gap-filled rather than taken from a later duplicate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_first, expr, lag, to_date
from pyspark.sql.types import StringType, TimestampType

from barframe.functions.dates import local_date, parse_trading_date
from barframe.functions.numbers import finite_or_null
from barframe.functions.windows import DAILY, Series
from barframe.operators.calendar import fill_calendar
from barframe.schemas import MEASURES, OHLCV
from barframe.session import ensure_min_partitions


def cast_measures(bars: DataFrame) -> DataFrame:
    """Cast existing measure columns to double. NaN, infinite and malformed values become null."""
    existing_columns = bars.columns
    return bars.withColumns(
        {name: finite_or_null(name) for name in MEASURES if name in existing_columns}
    )


def with_trading_date(
    bars: DataFrame, column: str = "date", time_zone: str = "UTC"
) -> DataFrame:
    """Convert ``column`` to DATE, parsing strings as written and timestamps in ``time_zone``."""
    data_type = bars.schema[column].dataType
    if isinstance(data_type, StringType):
        trading_date = parse_trading_date(column)
    elif isinstance(data_type, TimestampType):
        trading_date = local_date(column, repr(time_zone))
    else:
        trading_date = to_date(column)
    return bars.withColumn(column, trading_date)


def parse_raw_bars(raw_bars: DataFrame, series: Series = DAILY) -> DataFrame:
    """Parse the date and measure columns of raw bars. Unparseable values become null."""
    return cast_measures(with_trading_date(raw_bars, series.time))


def has_key(series: Series = DAILY) -> Column:
    """Check that a parsed row's series key and time columns are all non-null."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in series.row_key))


def is_complete() -> Column:
    """Check that a parsed bar's OHLCV columns are all non-null. The adjusted close is optional."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in OHLCV))


def is_traded() -> Column:
    """Check that a parsed bar has positive volume. Other days in a clean series are gap-filled."""
    return expr("volume > 0")


def is_valid() -> Column:
    """Check that a parsed bar is complete and traded. The result is never null."""
    return is_complete() & is_traded()


def drop_incomplete(bars: DataFrame) -> DataFrame:
    """Drop parsed bars with a null OHLCV column."""
    return bars.filter(is_complete())


def filter_traded(bars: DataFrame) -> DataFrame:
    """Keep parsed bars with positive volume."""
    return bars.filter(is_traded())


def filter_valid(bars: DataFrame) -> DataFrame:
    """Keep parsed bars that are complete and traded."""
    return filter_traded(drop_incomplete(bars))


def deduplicate_by_arrival(
    bars: DataFrame,
    order: Sequence[str] = ("seq",),
    series: Series = DAILY,
    copies: str | None = None,
) -> DataFrame:
    """Keep the first parsed row by ``order`` for each series and time, whether valid or not.

    Rows with a null key column are dropped. Rows that tie on ``order`` must be exact duplicates.
    ``copies`` names an optional output column holding the number of input rows per key.

    This uses an aggregate rather than a ranking window, so each task deduplicates locally before
    the shuffle, and a heavily duplicated symbol is distributed across all its dates. It also
    supports streaming, where it emits the first row so far for each key.
    """
    return _first_row_per_key(
        bars.filter(has_key(series)), series.row_key, order, copies
    )


def first_bars(
    raw_bars: DataFrame, order: Sequence[str] = ("seq",), series: Series = DAILY
) -> DataFrame:
    """Parse bars and keep each day's first, replacing the ``order`` columns with ``is_usable``.

    Validating before the shuffle lets Spark prune measures that are unused downstream. Rows with a
    null key are deduplicated and flagged unusable, because filtering them at the scan would make
    Spark parse every date twice.
    """
    flagged_bars = parse_raw_bars(raw_bars, series).withColumn(
        "is_usable", has_key(series) & is_valid()
    )
    return _first_row_per_key(flagged_bars, series.row_key, order).drop(*order)


def valid_bars(
    raw_bars: DataFrame, order: Sequence[str] = ("seq",), series: Series = DAILY
) -> DataFrame:
    """Deduplicate raw bars to the first arrival per day, then drop the invalid ones."""
    return _filter_usable(first_bars(raw_bars, order, series))


def clean_bars(
    raw_bars: DataFrame,
    order: Sequence[str] = ("seq",),
    series: Series = DAILY,
    partitions: int | None = None,
    time_zone: str = "UTC",
) -> DataFrame:
    """Deduplicate and validate raw bars, then fill the missing business days between them.

    ``order`` names the columns that define arrival order. Columns other than the key and OHLCV,
    such as ``adj_close``, pass through and are null on gap-filled days. ``partitions`` sets the
    number of partitions the series are distributed across. Timestamp dates require the exchange's
    ``time_zone``: east of UTC, local midnight falls on the previous UTC date.
    """
    raw_bars = with_trading_date(raw_bars, series.time, time_zone)
    deduplicated_bars = repartition_by_series(
        first_bars(raw_bars, order, series), partitions, series
    )
    return clean_deduplicated_bars(deduplicated_bars, series)


def clean_deduplicated_bars(
    deduplicated_bars: DataFrame, series: Series = DAILY
) -> DataFrame:
    """Drop unusable bars and fill gaps in :func:`first_bars` or :func:`merge_feed` output."""
    return fill_calendar(_filter_usable(deduplicated_bars).drop("feed_seq"), series)


def deduplicate_feed_bars(feed: DataFrame) -> DataFrame:
    """Apply :func:`first_bars` to feed messages, adding ``feed_seq``. Supports streaming."""
    return first_bars(feed.selectExpr("*", "seq AS feed_seq").drop("received_at"))


def merge_feed(
    existing_bars: DataFrame, feed: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Merge :func:`deduplicate_feed_bars` output into deduplicated history or a previous merge.

    Historical bars always take precedence, even if invalid; otherwise the lowest ``feed_seq`` is
    kept. Merges are therefore idempotent and order-independent. Feed columns missing from the
    history are dropped, except for ``feed_seq``.
    """
    extra_columns = set(feed.columns) - {*existing_bars.columns, "feed_seq"}
    # Repartition each side separately so that bars from a bucketed table avoid a shuffle.
    candidates = repartition_by_series(existing_bars, partitions).unionByName(
        repartition_by_series(feed.drop(*extra_columns), partitions),
        allowMissingColumns=True,
    )
    # Each day has at most two candidates, so deduplicate using the sort gap filling needs anyway.
    precedence_window = Window.partitionBy("symbol").orderBy(
        "date", asc_nulls_first("feed_seq")
    )
    return (
        candidates.withColumn("_previous", lag("date").over(precedence_window))
        .filter("_previous IS DISTINCT FROM date")
        .drop("_previous")
    )


def repartition_by_series(
    bars: DataFrame, partitions: int | None, series: Series = DAILY
) -> DataFrame:
    """Repartition by series key, or leave partitioning to Spark if ``partitions`` is ``None``.

    :func:`barframe.session.ensure_min_partitions` gives the upstream deduplication at least as
    many partitions.
    """
    if partitions is None:
        return bars
    ensure_min_partitions(bars.sparkSession, partitions)
    return bars.repartition(partitions, *series.keys)


def filter_by_symbols(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Keep the deduplicated rows whose symbol is in ``symbols``, which must list each only once.

    This uses an inner join because Spark would push a semi join below the deduplication, sending
    all raw rows of a heavily duplicated symbol to one task.
    """
    return rows.join(symbols.select("symbol"), "symbol")


def _first_row_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order: Sequence[str],
    copies: str | None = None,
) -> DataFrame:
    value_columns = [f"`{name}`" for name in rows.columns if name not in key_columns]
    count_exprs = [f"count(*) AS {copies}"] if copies else []
    grouped = rows.groupBy(*key_columns)
    if len(order) == 1:
        # Primitive aggregation buffers let Spark use a hash aggregate, which is twice as fast as
        # the sort aggregate that a struct requires.
        first_value_exprs = [
            f"min_by({name}, `{order[0]}`) AS {name}" for name in value_columns
        ]
        return grouped.agg(*map(expr, first_value_exprs + count_exprs))
    first_row_expr = f"min_by(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _first"
    return (
        grouped.agg(*map(expr, [first_row_expr, *count_exprs]))
        .select("*", "_first.*")
        .drop("_first")
    )


def _filter_usable(flagged_bars: DataFrame) -> DataFrame:
    return flagged_bars.filter("is_usable").drop("is_usable")
