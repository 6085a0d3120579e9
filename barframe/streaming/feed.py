"""Streaming jobs that upsert one row per key: daily bars, weekly volumes and spike alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from barframe.functions.dates import is_business_day, week_end
from barframe.functions.numbers import exceeds
from barframe.operators.cleaning import (
    clean_bars,
    deduplicate_by_arrival,
    has_key,
    is_valid,
    parse_raw_bars,
)
from barframe.operators.features import with_volatility
from barframe.operators.quality import find_unusable_rows
from barframe.operators.spikes import compute_range_statistics
from barframe.schemas import BAR_KEY, MEASURES
from barframe.sources.keyed_table import KeyedTable
from barframe.streaming.job import StreamJob, foreach_batch_with_revision


def deduplicate_feed_stream(feed: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate a feed stream by symbol and date, keeping the lowest ``seq`` seen so far."""
    return deduplicate_by_arrival(
        parse_raw_bars(feed).selectExpr(*BAR_KEY, "seq", *MEASURES), copies=copies
    )


class FirstBarsJob(StreamJob):
    """Keeps one valid bar per symbol and date, and quarantines each unusable message once.

    A late-arriving message with a lower ``seq`` replaces the stored bar, or deletes it if the
    message is invalid.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = KeyedTable(spark, f"{folder}/bars", BAR_KEY)
        self.quarantine_path = f"{folder}/quarantine"

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        quarantine_writer = (
            find_unusable_rows(stream)
            .dropDuplicates(["seq"])
            .writeStream.format("parquet")
        )
        return {
            "bars": foreach_batch_with_revision(
                deduplicate_feed_stream(stream), self._save
            ),
            "quarantine": quarantine_writer.option("path", self.quarantine_path),
        }

    def read(self) -> DataFrame:
        return self.bars.read()

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        self.bars.upsert(batch_df, ~is_valid(), revision)


class WeeklyVolumeJob(StreamJob):
    """Maintains weekly volume and closes per symbol, using the first bar of each weekday.

    A week's state has one slot per weekday, holding the message with the lowest ``seq``. A single
    aggregation therefore both deduplicates and sums, and a late bar updates its week at any age.
    """

    _WEEKDAYS = range(5)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.weeks = KeyedTable(spark, f"{folder}/weeks", BAR_KEY)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        weekly_df = (
            parse_raw_bars(stream)
            .filter(has_key() & is_business_day())
            .withColumns(
                {
                    "is_valid": is_valid(),
                    "weekday": expr("weekday(date)"),
                    "date": week_end(),
                }
            )
            .groupBy(*BAR_KEY)
            .agg(
                expr(f"{self._counted_values('volume')} AS volumes"),
                expr(f"{self._counted_values('close')} AS closes"),
            )
            .selectExpr(
                *BAR_KEY,
                "bigint(size(volumes)) AS bar_count",
                "aggregate(volumes, 0D, (total, volume) -> total + volume) AS volume_sum",
                "try_element_at(closes, 1) AS close_first",
                "try_element_at(closes, -1) AS close_last",
            )
        )
        return {"weeks": foreach_batch_with_revision(weekly_df, self._save)}

    def read(self) -> DataFrame:
        return self.weeks.read()

    def _counted_values(self, column: str) -> str:
        """Build SQL for an array of ``column`` over the week's valid first bars, Monday first."""
        weekday_exprs = ", ".join(
            f"min_by(IF(is_valid, {column}, NULL), IF(weekday = {day}, seq, NULL))"
            for day in self._WEEKDAYS
        )
        return f"array_compact(array({weekday_exprs}))"

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        self.weeks.upsert(batch_df, expr("bar_count = 0"), revision)


class SpikeAlertJob(StreamJob):
    """Alerts on new weekday bars whose range exceeds their symbol's historical threshold."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.thresholds = KeyedTable(spark, f"{folder}/thresholds", ["symbol"])
        self.alerts = KeyedTable(spark, f"{folder}/alerts", BAR_KEY)

    def load(self, history: DataFrame) -> None:
        """Compute and save the thresholds from raw history. Call once, before the first start."""
        range_stats = compute_range_statistics(with_volatility(clean_bars(history)))
        self.thresholds.overwrite(
            range_stats.select("symbol", "threshold", "last_date").dropna()
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": foreach_batch_with_revision(
                deduplicate_feed_stream(stream, copies="copies"), self._save
            )
        }

    def read(self) -> DataFrame:
        return self.alerts.read().drop("is_alert")

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        alert_updates = (
            with_volatility(batch_df.filter(is_business_day()))
            .join(self.thresholds.read(), "symbol")
            .withColumn("is_alert", is_valid() & exceeds("volatility_abs", "threshold"))
            # Only a key received more than once can have an earlier alert to retract.
            .filter("date > last_date AND (is_alert OR copies > 1)")
            .selectExpr(*BAR_KEY, "seq", "volatility_abs", "threshold", "is_alert")
        )
        self.alerts.upsert(alert_updates, expr("NOT is_alert"), revision)
