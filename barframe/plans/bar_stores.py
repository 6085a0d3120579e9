"""Daily bar stores with three conflict resolution strategies for redelivered days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, isnull

from barframe.functions.windows import DAILY
from barframe.operators.cleaning import (
    clean_bars,
    deduplicate_by_arrival,
    filter_valid,
    parse_raw_bars,
)
from barframe.operators.quality import find_unparseable_rows, find_unusable_rows
from barframe.schemas import BAR_KEY, MEASURES
from barframe.sources.csv_files import validate_files, parse_files
from barframe.sources.keyed_table import KeyedTable
from barframe.sources.scratch import materialise


class FirstBarStore:
    """Insert-only store that keeps the first bar delivered per symbol and day, even if invalid."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.bars = KeyedTable(spark, f"{folder}/bars", BAR_KEY)
        self.set_aside = KeyedTable(spark, f"{folder}/set_aside", ["seq"])

    def load(self, history: DataFrame) -> None:
        """Initialise the store from raw history."""
        self.bars.overwrite(self._first_bars(history, "history"))

    def merge(self, feed: DataFrame) -> None:
        """Insert feed bars whose key is not yet stored, and quarantine unparseable rows."""
        self.set_aside.upsert(find_unparseable_rows(feed).distinct())
        incoming = self._first_bars(feed, "feed")
        self.bars.upsert(
            incoming.join(self.bars.matching(incoming), list(BAR_KEY), "left_anti")
        )

    def read(self) -> DataFrame:
        """Return the stored bars with their ``origin`` (history or feed) and ``seq``."""
        return self.bars.read()

    @staticmethod
    def _first_bars(raw: DataFrame, origin: str) -> DataFrame:
        deduplicated = deduplicate_by_arrival(parse_raw_bars(raw))
        return deduplicated.selectExpr(
            *BAR_KEY, f"'{origin}' AS origin", "seq", *MEASURES
        )


class CorrectedBarStore:
    """Keeps the latest valid feed message per symbol and day, falling back to the historical bar."""

    _MEASURES = f"struct({', '.join(MEASURES)})"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.bars = KeyedTable(spark, f"{folder}/bars", BAR_KEY)
        self.set_aside = KeyedTable(spark, f"{folder}/set_aside", ["seq"])

    def load(self, history: DataFrame) -> None:
        """Initialise the store from the valid first arrivals in raw history."""
        self.bars.overwrite(
            filter_valid(deduplicate_by_arrival(parse_raw_bars(history))).selectExpr(
                *BAR_KEY,
                "seq",
                *MEASURES,
                "false AS from_feed",
                f"IF(false, {self._MEASURES}, NULL) AS replaced",
            )
        )

    def upsert(self, feed: DataFrame) -> None:
        """Upsert the feed's valid messages, which may be out of order, and quarantine the rest.

        A corrected row retains the historical measures in ``replaced`` across repeated updates.
        """
        self.set_aside.upsert(find_unusable_rows(feed).distinct())
        messages = filter_valid(parse_raw_bars(feed)).selectExpr(
            "*", "~seq AS newest_first"
        )
        latest_messages = deduplicate_by_arrival(messages, ["newest_first"])
        stored = self.bars.matching(latest_messages).selectExpr(
            *BAR_KEY,
            "IF(from_feed, seq, NULL) AS stored_message",
            f"IF(from_feed, replaced, {self._MEASURES}) AS replaced",
        )
        self.bars.upsert(
            latest_messages.join(stored, list(BAR_KEY), "left")
            .filter("stored_message IS NULL OR seq > stored_message")
            .selectExpr(*BAR_KEY, "seq", *MEASURES, "true AS from_feed", "replaced")
        )

    def read(self) -> DataFrame:
        """Return the current bars, marked ``inserted``, ``updated`` or ``unchanged`` vs. history."""
        action_expr = f"""CASE WHEN NOT from_feed OR replaced <=> {self._MEASURES} THEN 'unchanged'
                          WHEN replaced IS NULL THEN 'inserted'
                          ELSE 'updated' END"""
        return self.bars.read().selectExpr(
            *BAR_KEY, f"{action_expr} AS action", "seq", *MEASURES
        )


class DownloadedHistoryStore:
    """Keeps only the clean bars from each symbol's latest valid file."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.bars = KeyedTable(spark, f"{folder}/bars", ["symbol"])
        # Tracked separately from the bars because a symbol's latest file may contain no valid bars.
        self.loaded_files = KeyedTable(spark, f"{folder}/loaded_files", ["symbol"])

    def load(self, files: DataFrame) -> None:
        """Replace the history of each symbol that has a valid file newer than the one last loaded.

        Only those files are parsed. Loads are idempotent and order-independent.
        """
        latest_files = (
            validate_files(files)
            .filter("status = 'ok'")
            .groupBy("symbol")
            .agg(expr("max(file_id) AS file_id"))
        )
        if self.loaded_files.revision() is not None:
            loaded = self.loaded_files.read().selectExpr(
                "symbol", "file_id AS loaded_id"
            )
            latest_files = (
                latest_files.join(loaded, "symbol", "left")
                .filter("loaded_id IS NULL OR file_id > loaded_id")
                .drop("loaded_id")
            )
        files_to_load = materialise(latest_files, "newest-files")
        raw_bars = parse_files(files.join(files_to_load, "file_id", "left_semi")).drop(
            "extras"
        )
        clean = clean_bars(raw_bars, ["line_no"], DAILY.split_by("file_id"))
        # A null-date tombstone per symbol deletes its old bars even if there are no new ones.
        self.bars.upsert(
            clean.unionByName(files_to_load, allowMissingColumns=True), isnull("date")
        )
        self.loaded_files.upsert(files_to_load)

    def read(self) -> DataFrame:
        """Return the clean bars with their source ``file_id``."""
        return self.bars.read().selectExpr(*BAR_KEY, "file_id", *MEASURES)
