"""The raw stage: bars stored as delivered, from which all downstream stages can be rebuilt."""

import functools
import re
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from barframe.sources import completion
from barframe.sources.files import FileSystemClient
from barframe.sources.parquet import ParquetTable, compact_parquet_writer
from barframe.sources.periods import PeriodPartitioning
from barframe.sources.symbol_table import SymbolTable

_DELIVERY_NAME_PATTERN = re.compile(r"[A-Za-z0-9._-]+")
_FEED_FOLDER_PREFIX = "delivery=feed-"
_APPLIED_FILE = "_applied.json"
# Cap the file size: a Parquet row group is not splittable, so the task that deduplicates it has to
# hold all of its dates.
_ROWS_PER_FILE = 250_000


class RawStage:
    """Stores the historical load and each later named feed delivery in its own Parquet partition.

    Raw rows are written without a shuffle because they can be heavily skewed by symbol.
    Two derived tables let a refresh avoid scanning the history: ``first_bars`` holds each day's
    deduplicated bar, and ``last_traded`` holds each symbol's last traded day in every period.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int, periods: PeriodPartitioning
    ) -> None:
        self.spark = spark
        self.path = path
        self.first_bars = SymbolTable(
            spark, f"{path}/_derived/first_bars", buckets, periods
        )
        self.last_traded = SymbolTable(spark, f"{path}/_derived/last_traded", buckets)
        self._files = FileSystemClient(spark)
        self._history_folder = f"{path}/delivery=history"
        self._recent_path = f"{path}/_derived/recent_deliveries.json"

    def is_complete(self) -> bool:
        """Return whether the historical load was fully written."""
        return completion.is_finished(self.spark, self._history_folder)

    def overwrite(self, history: DataFrame) -> None:
        """Overwrite the stage with a historical load, removing all feed deliveries."""
        (
            compact_parquet_writer(history.selectExpr("*", "'history' AS delivery"))
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .option("maxRecordsPerFile", _ROWS_PER_FILE)
            .partitionBy("delivery")
            .save(self.path)
        )
        completion.mark_complete(self._history_folder, history)

    def history(self) -> DataFrame:
        """Read the historical load."""
        return self._read([self._history_folder])

    def add_delivery(self, name: str, bars: DataFrame) -> None:
        """Save a delivery, overwriting any existing delivery with the same name."""
        delivery_table = ParquetTable(self.spark, self._feed_folder(name))
        recent_names = sorted({name, *self.pending_deliveries()})
        self._files.write_record(self._recent_path, {"deliveries": recent_names})
        delivery_table.overwrite(bars)

    def deliveries(self, names: Iterable[str]) -> DataFrame:
        """Read one or more deliveries by name."""
        return self._read([self._feed_folder(name) for name in names])

    def delivery_names(self) -> list[str]:
        """Return the names of all fully written deliveries."""
        folders = completion.list_completed_folders(
            self.spark, self.path, f"{_FEED_FOLDER_PREFIX}*"
        )
        return [folder.rpartition(_FEED_FOLDER_PREFIX)[2] for folder in folders]

    def pending_deliveries(self) -> list[str]:
        """Return the names of saved but unapplied deliveries, without listing every delivery."""
        manifest = self._files.read_record(self._recent_path) or {"deliveries": []}
        return [
            name
            for name in manifest["deliveries"]
            if completion.is_finished(self.spark, self._feed_folder(name))
            and not self.is_applied(name)
        ]

    def mark_applied(self, name: str) -> None:
        """Record that a delivery has been applied to all downstream stages."""
        self._files.write_record(
            f"{self._feed_folder(name)}/{_APPLIED_FILE}", {"delivery": name}
        )

    def is_applied(self, name: str) -> bool:
        """Return whether :meth:`mark_applied` was called for a delivery."""
        return (
            self._files.read_record(f"{self._feed_folder(name)}/{_APPLIED_FILE}")
            is not None
        )

    def _read(self, folders: list[str]) -> DataFrame:
        """Union the folders with one scan per schema, as deliveries may differ in extra columns."""
        folders_by_schema = defaultdict(list)
        for folder in folders:
            folders_by_schema[
                completion.read_completed_schema(self.spark, folder)
            ].append(folder)
        dfs = (
            self.spark.read.schema(schema).parquet(*paths)
            for schema, paths in folders_by_schema.items()
        )
        return functools.reduce(
            lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
        )

    def _feed_folder(self, name: str) -> str:
        if not _DELIVERY_NAME_PATTERN.fullmatch(name):
            raise ValueError(
                f"a delivery name takes letters, digits and . _ - only, got {name!r}"
            )
        return f"{self.path}/{_FEED_FOLDER_PREFIX}{name}"
