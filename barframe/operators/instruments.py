"""Enrich rows with instrument reference data. Symbols may be missing from the instruments table."""

from pyspark.sql import DataFrame

from barframe.functions.dates import parse_bar_timestamp, is_valid_time_zone, local_date
from barframe.functions.windows import DAILY
from barframe.operators.cleaning import (
    clean_deduplicated_bars,
    first_bars,
    repartition_by_series,
)
from barframe.operators.lookups import join_dimension
from barframe.schemas import BAR_KEY, MEASURES

UNKNOWN = "unknown"


def with_attribute(
    series_rows: DataFrame, instruments: DataFrame, name: str
) -> DataFrame:
    """Add a string column from ``instruments``, using ``unknown`` for nulls and unmatched symbols.

    Intended for daily or coarser series, where no single symbol can skew the join.
    """
    enriched_rows = series_rows.join(
        instruments.select("symbol", name), "symbol", "left"
    )
    return enriched_rows.fillna({name: UNKNOWN})


def symbol_time_zones(instruments: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Return ``symbol`` and ``time_zone`` for instruments whose exchange has a valid time zone."""
    valid_exchanges = exchanges.filter(is_valid_time_zone("time_zone"))
    return instruments.join(valid_exchanges, "exchange_code").select(
        "symbol", "time_zone"
    )


def with_time_zone(rows: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add the ``time_zone`` of the symbol's exchange, defaulting to UTC."""
    return join_dimension(rows, time_zones, ["symbol"]).fillna({"time_zone": "UTC"})


def with_local_date(
    rows: DataFrame, time_zones: DataFrame, timestamp_column: str
) -> DataFrame:
    """Add ``date``, the exchange-local date of ``timestamp_column``, defaulting to UTC."""
    rows_with_zone = with_time_zone(rows, time_zones)
    return rows_with_zone.withColumn(
        "date", local_date(timestamp_column, "time_zone")
    ).drop("time_zone")


def with_bar_timestamp(raw_bars: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Add ``time_zone`` and parse the ``date`` string as a timestamp, or null if unparseable."""
    return with_time_zone(raw_bars, time_zones).withColumn(
        "date", parse_bar_timestamp("date", "time_zone")
    )


def clean_stamped_bars(timestamped_bars: DataFrame, partitions: int) -> DataFrame:
    """Clean bars whose ``date`` is a timestamp, using the local date in each bar's ``time_zone``.

    Each day keeps the ``seq`` of its source bar; gap-filled days have a null ``seq``.
    """
    series = DAILY.split_by("time_zone")
    dated_bars = timestamped_bars.withColumns(
        {"date": local_date("date", "time_zone"), "turn": timestamped_bars["seq"]}
    )
    deduplicated_bars = repartition_by_series(
        first_bars(dated_bars, ["turn"], series), partitions
    )
    return clean_deduplicated_bars(deduplicated_bars, series).select(
        *BAR_KEY, "time_zone", "seq", *MEASURES
    )
