"""Streaming jobs that aggregate rows which a later micro-batch can still replace.

Spark cannot chain two aggregations in update mode. Instead, the state store deduplicates, the sink
saves the deduplicated rows, and the groups affected by a batch are re-aggregated from those rows.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming import DataStreamWriter

from barframe.functions.dates import utc_date
from barframe.operators.cleaning import has_key, is_valid, parse_raw_bars
from barframe.operators.instruments import with_local_date
from barframe.operators.intraday import deduplicate_intraday_bars, aggregate_to_daily
from barframe.schemas import BAR_KEY
from barframe.sources.keyed_table import KeyedTable
from barframe.streaming.job import StreamJob, foreach_batch_with_revision


def _upsert_and_read_days(
    table: KeyedTable, rows: DataFrame, revision: int, date_col: str
) -> DataFrame:
    """Upsert a batch and return all saved rows for the dates it contains.

    The number of distinct dates is small, so they are inlined as a literal filter that lets the
    scan prune all other partitions.
    """
    observation = Observation()
    observed_df = rows.observe(
        observation, expr(f"collect_set(unix_date({date_col})) AS days")
    )
    table.upsert(observed_df, revision=revision)
    date_literals = [
        f"date_from_unix_date({epoch_day})"
        for epoch_day in observation.get.get("days") or ()
    ]
    return table.read(revision).filter(
        f"{date_col} IN ({', '.join(date_literals) or 'NULL'})"
    )


class FeedHealthJob(StreamJob):
    """Counts the feed's rows, messages, unusable bars and late bars per UTC arrival date."""

    def __init__(
        self, spark: SparkSession, folder: str, usual_delay_days: int = 1
    ) -> None:
        super().__init__(spark, folder)
        self.usual_delay_days = usual_delay_days
        self.messages = KeyedTable(
            spark,
            f"{folder}/messages",
            ["received_date", "seq"],
            partition_by="received_date",
        )
        self.days = KeyedTable(spark, f"{folder}/days", ["received_date"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = (
            parse_raw_bars(stream)
            .withColumns(
                {
                    "received_date": utc_date("received_at"),
                    "is_usable": has_key() & is_valid(),
                }
            )
            .groupBy("received_date", "seq")
            .agg(
                expr("count(*) AS copies"),
                expr("max(is_usable) AS is_usable"),
                expr("max(datediff(received_date, date)) AS delay"),
            )
        )
        return {"days": foreach_batch_with_revision(messages, self._save)}

    def read(self) -> DataFrame:
        return self.days.read()

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        daily_counts = (
            _upsert_and_read_days(self.messages, batch_df, revision, "received_date")
            .groupBy("received_date")
            .agg(
                expr("sum(copies) AS row_count"),
                expr("count(*) AS message_count"),
                expr("count_if(NOT is_usable) AS unusable_count"),
                expr(f"count_if(delay > {self.usual_delay_days}) AS late_count"),
                expr("max(delay) AS max_delay_days"),
            )
        )
        self.days.upsert(daily_counts, revision=revision)


class DailyBarJob(StreamJob):
    """Aggregates intraday bars into daily bars per symbol and exchange-local date."""

    def __init__(self, spark: SparkSession, folder: str, time_zones: DataFrame) -> None:
        super().__init__(spark, folder)
        self.time_zones = time_zones
        self.intraday = KeyedTable(
            spark, f"{folder}/intraday", [*BAR_KEY, "bar_time"], partition_by="date"
        )
        self.daily = KeyedTable(spark, f"{folder}/daily", BAR_KEY)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "daily": foreach_batch_with_revision(
                deduplicate_intraday_bars(stream), self._save
            )
        }

    def read(self) -> DataFrame:
        return self.daily.read()

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        dated_df = with_local_date(batch_df, self.time_zones, "bar_time")
        intraday_bars = _upsert_and_read_days(self.intraday, dated_df, revision, "date")
        affected_keys = self.intraday.changes(revision).select(*BAR_KEY).distinct()
        # Aggregate before the join to avoid shuffling a symbol's whole day into one task.
        daily_bars = affected_keys.join(
            aggregate_to_daily(intraday_bars), list(BAR_KEY), "left"
        )
        # An affected key with no aggregate has no valid bars left, so delete it.
        self.daily.upsert(daily_bars, isnull("bar_count"), revision)
