"""Streaming job that maintains each symbol's latest indicator values from the live feed."""

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_list, expr, struct
from pyspark.sql.streaming import DataStreamWriter

from barframe.operators.cleaning import (
    clean_deduplicated_bars,
    first_bars,
    deduplicate_feed_bars,
    has_key,
    merge_feed,
    filter_by_symbols,
)
from barframe.operators.latest import latest_indicators
from barframe.schemas import BAR_KEY, OHLCV
from barframe.sources.bucketing import (
    bucket_filter,
    resolve_bucket_count,
    symbol_bucket,
)
from barframe.sources.keyed_table import KeyedTable
from barframe.sources.parquet import save_parquet
from barframe.sources.periods import full_partition_range
from barframe.sources.symbol_table import SymbolTable
from barframe.streaming.job import StreamJob, foreach_batch_with_revision

_BAR_FIELDS = ("date", *OHLCV, "is_usable", "feed_seq")


class IndicatorStateJob(StreamJob):
    """Publishes a symbol's latest indicator values after every micro-batch that contains it.

    Each symbol's row also stores a resume point and the few dozen bars since, which is enough to
    update the values incrementally. The job reads the history and the earlier feed only when a
    late bar arrives for an already settled date, and then only that symbol's bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int | None = None
    ) -> None:
        super().__init__(spark, folder)
        self.buckets = resolve_bucket_count(spark, folder, buckets)
        self.history = SymbolTable(spark, f"{folder}/history", self.buckets)
        # The feed table is rarely read and never compacted; every batch reads the latest values.
        self.feed = KeyedTable(
            spark,
            f"{folder}/feed",
            ["bucket", *BAR_KEY],
            math.inf,
            partition_by="bucket",
        )
        self.latest = KeyedTable(spark, f"{folder}/latest", ["symbol"], max_changes=4)

    def load(self, history: DataFrame) -> None:
        """Compute the initial values from raw history. Call once, before the first start."""
        deduplicated_df = first_bars(history).selectExpr(
            "*", "bigint(NULL) AS feed_seq"
        )
        self.history.overwrite(deduplicated_df.select("symbol", *_BAR_FIELDS))
        self.latest.overwrite(_compute_states(self.history.read().filter(has_key())))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "latest": foreach_batch_with_revision(
                deduplicate_feed_bars(stream).filter(has_key()), self._save
            )
        }

    def read(self) -> DataFrame:
        return self.latest.read().filter("date IS NOT NULL").drop("resume", "bars")

    def _save(self, batch_df: DataFrame, revision: int) -> None:
        batch_df = batch_df.select(
            "symbol", *_BAR_FIELDS, symbol_bucket(self.buckets).alias("bucket")
        )
        self.feed.upsert(
            batch_df.repartition(self.buckets, "symbol"), revision=revision
        )
        affected_symbols, late_buckets = self._touched_symbols(revision)
        existing_bars = affected_symbols.filter("NOT is_late").selectExpr(
            "symbol", "inline(bars)"
        )
        if late_buckets:
            earlier_feed = (
                self.feed.read(revision)
                .filter(bucket_filter(late_buckets))
                .drop("bucket")
            )
            past_bars = self.history.read(
                full_partition_range(late_buckets)
            ).unionByName(earlier_feed)
            existing_bars = existing_bars.unionByName(
                filter_by_symbols(
                    past_bars.filter(has_key()), affected_symbols.filter("is_late")
                )
            )
        num_partitions = min(self.buckets, self.spark.sparkContext.defaultParallelism)
        bars = merge_feed(existing_bars, self.feed.changes(revision), num_partitions)
        self.latest.upsert(_compute_states(bars, affected_symbols), revision=revision)

    def _touched_symbols(self, revision: int) -> tuple[DataFrame, list[int]]:
        """Return the batch's symbols with their prior state, and the buckets with late bars.

        A late bar invalidates its symbol's resume point, which is returned as null.
        """
        is_late = "coalesce(earliest <= resume.settled_until, false)"
        observation = Observation()
        affected_symbols = (
            self.feed.changes(revision)
            .groupBy("bucket", "symbol")
            .agg(expr("min(date) AS earliest"))
            .join(self.latest.read(revision - 1), "symbol", "left")
            .withColumn("is_late", expr(is_late))
            .observe(
                observation, expr("collect_set(IF(is_late, bucket, NULL)) AS buckets")
            )
            .selectExpr(
                "symbol", "is_late", "IF(is_late, NULL, resume) AS resume", "bars"
            )
        )
        saved_df = save_parquet(affected_symbols, f"{self.folder}/touched_symbols")
        return saved_df, observation.get.get("buckets") or []


def _compute_states(
    bars: DataFrame, resume_points: DataFrame | None = None
) -> DataFrame:
    """Compute each symbol's latest values (null without a valid bar) and unsettled ``bars``."""
    return (
        bars.groupBy("symbol")
        .agg(collect_list(struct(*_BAR_FIELDS)).alias("bars"))
        .join(
            latest_indicators(clean_deduplicated_bars(bars), resume_points),
            "symbol",
            "left",
        )
        .withColumn(
            "bars", expr("filter(bars, x -> resume IS NULL OR x.date >= resume.date)")
        )
    )
