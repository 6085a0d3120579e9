"""Point-in-time snapshots of each symbol's latest trend values for each day of the feed.

Rebuilding a symbol's history for every run would cost its length times the number of runs. A
snapshot depends only on the first bar and the last 30 known at the time, so each bar is instead
exploded to only the runs in which it can be one of those.
"""

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_from_unix_date, expr, lit, unix_date

from barframe.functions.dates import business_day_number, is_business_day, utc_date
from barframe.functions.indicators import relative_strength_index
from barframe.functions.windows import DAILY, Series
from barframe.operators.calendar import fill_calendar
from barframe.operators.cleaning import deduplicate_by_arrival, is_valid, parse_raw_bars
from barframe.operators.features import RSI_ROWS, TREND_ROWS
from barframe.schemas import BAR_KEY

# Runs are identified by days since the Unix epoch. These sentinels sort before and after all runs.
_MIN_RUN = -(10**9)
_MAX_RUN = 10**9

_RUN_SERIES = DAILY.split_by("run")


def trend_snapshots(
    history: DataFrame,
    feed: DataFrame,
    run_dates: Collection[datetime.date] | None = None,
) -> DataFrame:
    """Return the latest clean row as of each UTC day of the feed, for each symbol received that day.

    ``run_dates`` limits the result to those days.
    """
    messages = parse_raw_bars(feed).withColumn(
        "run", unix_date(utc_date("received_at"))
    )
    runs = messages.select(*_RUN_SERIES.keys).distinct()
    if run_dates is not None:
        runs = runs.filter(date_from_unix_date("run").isin(list(run_dates)))
    run_bounds = runs.groupBy("symbol").agg(
        expr("min(run) AS first_run"), expr("max(run) AS last_run")
    )
    bars_by_run = (
        _with_expiry_run(_bars_with_validity_range(history, messages, run_bounds))
        .selectExpr(
            *BAR_KEY,
            "close",
            "greatest(known_from, first_run) AS first_run",
            "least(known_until - 1, needed_until - 1, last_run) AS last_run",
        )
        .filter("first_run <= last_run")
        .selectExpr(*BAR_KEY, "close", "explode(sequence(first_run, last_run)) AS run")
        .join(runs, list(_RUN_SERIES.keys), "left_semi")
    )
    return _latest_row_per_run(bars_by_run)


def _bars_with_validity_range(
    history: DataFrame, messages: DataFrame, run_bounds: DataFrame
) -> DataFrame:
    """Return the valid bars that survive deduplication in runs ``[known_from, known_until)``.

    A message is superseded if a later run receives one for the same day with a lower ``seq``.
    """
    history_bars = deduplicate_by_arrival(parse_raw_bars(history)).withColumn(
        "run", lit(_MIN_RUN)
    )
    feed_bars = deduplicate_by_arrival(messages, series=_RUN_SERIES)
    candidates = history_bars.unionByName(feed_bars, allowMissingColumns=True).select(
        *BAR_KEY,
        "close",
        "seq",
        expr("run AS known_from"),
        is_valid().alias("is_valid"),
    )
    bar_versions = Series(BAR_KEY, "known_from")
    return (
        candidates.repartition("symbol")
        .join(run_bounds, "symbol")
        .withColumns(
            {
                "best_seq": bar_versions.before("min(seq)"),
                "since": bar_versions.before("min(known_from)"),
            }
        )
        .filter(f"since IS NULL OR (since > {_MIN_RUN} AND seq < best_seq)")
        .withColumn(
            "known_until", bar_versions.ordered(f"lead(known_from, 1, {_MAX_RUN})")
        )
        .filter("is_valid")
    )


def _with_expiry_run(bars: DataFrame) -> DataFrame:
    """Add ``needed_until``, a run from which a bar cannot be the first or among the last 30.

    Only bars that are never superseded can evict another bar. Weekend bars do not anchor prices,
    so they only evict each other.
    """
    day_type_series = DAILY.split_by("on_calendar")
    lookahead_frame = ("1 FOLLOWING", f"{TREND_ROWS} FOLLOWING")
    return (
        bars.withColumn("on_calendar", is_business_day())
        .selectExpr(
            "*", f"IF(known_until = {_MAX_RUN}, known_from, {_MAX_RUN}) AS settled"
        )
        .withColumns(
            {
                "earlier_settled": day_type_series.before("min(settled)"),
                "later_settled": day_type_series.between(
                    "max(settled)", *lookahead_frame
                ),
                "later_count": day_type_series.between("count(*)", *lookahead_frame),
            }
        )
        .selectExpr(
            "*",
            f"IF(earlier_settled IS NULL OR later_count < {TREND_ROWS}, {_MAX_RUN},"
            " greatest(earlier_settled, later_settled)) AS needed_until",
        )
    )


def _latest_row_per_run(bars_by_run: DataFrame) -> DataFrame:
    """Gap-fill the last 30 days of each run's series and aggregate them into its latest row."""
    row_count = (
        _RUN_SERIES.whole("max(day)")
        - _RUN_SERIES.whole("min(IF(weekday(date) < 5, day, NULL))")
        + 1
    )
    counted_bars = bars_by_run.withColumn("day", business_day_number()).withColumn(
        "row_count", row_count
    )
    series = _RUN_SERIES.split_by("row_count")
    rsi_filter = f"FILTER (WHERE place >= least(row_count, {TREND_ROWS}) - {RSI_ROWS})"
    return (
        fill_calendar(counted_bars.drop("day"), series, last_days=TREND_ROWS)
        .withColumns({"change": series.change("close"), "place": series.position()})
        .groupBy(*series.keys)
        .agg(
            expr("max(date) AS date"),
            expr("max_by(close, date) AS close"),
            expr("avg(close) AS mean_close"),
            expr(f"sum(greatest(change, 0)) {rsi_filter} AS gains"),
            expr(f"sum(greatest(-change, 0)) {rsi_filter} AS losses"),
        )
        .withColumn("rsi", relative_strength_index("gains", "losses"))
        .selectExpr(
            "date_from_unix_date(run) AS run_date",
            *BAR_KEY,
            "bigint(row_count) AS row_count",
            "close",
            f"IF(row_count >= {TREND_ROWS}, mean_close, NULL) AS ma_close_30d",
            f"IF(row_count > {RSI_ROWS}, rsi, NULL) AS rsi_14",
        )
    )
