"""Price behaviour around earnings releases and economic announcements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barframe.functions.dates import business_day_number
from barframe.functions.windows import DAILY
from barframe.operators.cleaning import filter_traded
from barframe.operators.instruments import with_local_date
from barframe.operators.spikes import with_spike_flag
from barframe.schemas import BAR_KEY


def latest_release_per_day(releases: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Return the ``release_id`` of the latest release for each symbol and local ``date``.

    Timestamp ties are broken by the lowest id. Aggregating to one row per day prevents duplicate
    releases from causing fan-out in downstream joins.
    """
    complete_releases = releases.select("symbol", "release_id", "released_at").dropna()
    latest_first = "struct(-unix_micros(released_at), release_id)"
    return (
        with_local_date(complete_releases, time_zones, "released_at")
        .groupBy(*BAR_KEY)
        .agg(expr(f"min_by(release_id, {latest_first}) AS release_id"))
    )


def align_with_events(
    days: DataFrame,
    releases: DataFrame,
    macro_events: DataFrame,
    max_days_after: int = 3,
) -> DataFrame:
    """Match each symbol and date in ``days`` to its latest release and that date's macro events.

    ``releases`` is the output of :func:`latest_release_per_day`. Each release is exploded over its
    own date and the next ``max_days_after`` days, which turns the as-of lookup into an equi-join.
    """
    release_lookup = (
        releases.selectExpr("*", f"explode(sequence(0, {max_days_after})) AS distance")
        .groupBy("symbol", expr("date_add(date, distance) AS date"))
        .agg(
            expr("min_by(release_id, distance) AS release_id"),
            expr("min(distance) AS days_after_release"),
        )
    )
    macro_event_counts = macro_events.groupBy(expr("event_date AS date")).count()
    return (
        days.select(*BAR_KEY)
        .join(release_lookup, list(BAR_KEY), "left")
        .join(macro_event_counts, "date", "left")
        .selectExpr(
            *BAR_KEY,
            "release_id",
            "days_after_release",
            "coalesce(count, 0) AS macro_event_count",
            """CASE WHEN release_id IS NULL THEN IF(count IS NULL, 'none', 'macro')
                    ELSE IF(count IS NULL, 'earnings', 'both') END AS aligned_with""",
        )
    )


def release_profile(
    features: DataFrame, releases: DataFrame, max_offset: int = 5
) -> DataFrame:
    """Aggregate range, spikes and volume for traded days within ``max_offset`` rows of a release.

    Each release is anchored to the first business day on or after it, and is ignored if it falls
    outside its symbol's date range. ``releases`` is the output of :func:`latest_release_per_day`.
    """
    event_windows = (
        releases.groupBy(
            "symbol", (business_day_number("date - 1") + 1).alias("anchor")
        )
        .agg(expr("max(date) AS release_date"))
        .selectExpr(
            "*", f"explode(sequence(-{max_offset}, {max_offset})) AS row_offset"
        )
        .selectExpr("*", "anchor + row_offset AS day")
    )
    daily_stats = (
        features.withColumn("day", business_day_number())
        .transform(with_spike_flag)
        .withColumns(
            {
                "first_date": DAILY.whole("min(date)"),
                "last_day": DAILY.whole("max(day)"),
                "usual_volume": DAILY.whole("avg(nullif(volume, 0))"),
            }
        )
    )
    return (
        filter_traded(daily_stats)
        .join(event_windows, ["symbol", "day"])
        .filter("release_date >= first_date AND anchor <= last_day")
        .groupBy("row_offset")
        .agg(
            expr("count(*) AS observations"),
            expr("count_if(is_spike) AS spike_count"),
            expr("avg(volatility_pct) AS mean_volatility_pct"),
            expr("avg(volume / usual_volume) AS mean_volume_ratio"),
        )
    )
