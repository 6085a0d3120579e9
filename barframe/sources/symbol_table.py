"""Per-symbol time series tables whose recent rows can be replaced without a full rewrite.

A table is always a standard Parquet or CSV folder that any tool can read. It is partitioned by
``bucket``, a hash of the symbol, and by ``period``, which separates recent months from historical
data. An incremental refresh overwrites only the affected partitions.
"""

from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from barframe.schemas import BAR_KEY
from barframe.sources import bucketing, completion
from barframe.sources.csv_tables import (
    csv_writer,
    sort_within_symbol_partitions,
    read_csv,
)
from barframe.sources.files import FileSystemClient
from barframe.sources.parquet import compact_parquet_writer
from barframe.sources.partitions import has_lost_partitions, replacing_partitions
from barframe.sources.periods import (
    PeriodPartitioning,
    PartitionRange,
    partition_filter,
)

_PARTITION_COLUMNS = ("bucket", "period")


class SymbolTable:
    """A Parquet table bucketed by symbol, so per-symbol window functions need no shuffle."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int,
        periods: PeriodPartitioning | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.buckets = buckets
        self.periods = periods or PeriodPartitioning(spark)

    def is_complete(self) -> bool:
        """Return whether the last overwrite completed and no crash has lost a partition since."""
        is_finished = completion.is_finished(self.spark, self.path)
        return is_finished and not has_lost_partitions(self.spark, self.path)

    def read(
        self, partition_range: PartitionRange | None = None, with_hidden: bool = False
    ) -> DataFrame:
        """Read the table or a partition range. Columns prefixed with ``_`` are hidden by default."""
        schema = completion.read_completed_schema(self.spark, self.path)
        rows = self._scan(schema)
        # An empty table has no partition folders to infer the partition columns from.
        if partition_range is not None and "bucket" in rows.columns:
            rows = rows.filter(partition_filter(partition_range))
        hidden_cols = (
            []
            if with_hidden
            else [name for name in schema.names if name.startswith("_")]
        )
        return rows.drop(*_PARTITION_COLUMNS, *hidden_cols)

    def size(self, partition_range: PartitionRange) -> int:
        """Return the total size in bytes of the partitions in ``partition_range``."""
        fs = FileSystemClient(self.spark)
        folders = fs.glob(self.path, _partition_glob(partition_range))
        return sum(
            fs.size(folder)
            for folder in folders
            if _is_partition_in_range(partition_range, folder)
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._save(self._partitioned(rows), "static")
        completion.mark_complete(self.path, rows)

    def replace(self, partition_range: PartitionRange, rows: DataFrame) -> None:
        """Overwrite the given partitions with ``rows``, which may read from those same partitions."""
        is_in_range = partial(_is_partition_in_range, partition_range)
        with replacing_partitions(
            self.spark, self.path, _partition_glob(partition_range), is_in_range
        ):
            self._save(self._partitioned(rows), "dynamic")

    def spliced(
        self, partition_range: PartitionRange, cutoffs: DataFrame, new_rows: DataFrame
    ) -> DataFrame:
        """Return the rows in range, with ``new_rows`` replacing those on or after a symbol's ``cut``.

        With a shuffle hash join, each task builds a hash table of only its own symbols' cutoff
        dates, so the existing bucketed rows are not shuffled.
        """
        cutoffs = cutoffs.selectExpr("symbol AS _of", "cut AS _cut").hint(
            "shuffle_hash"
        )
        existing_df = self.read(partition_range, with_hidden=True)
        retained_df = existing_df.join(
            cutoffs, expr("symbol = _of AND date >= _cut"), "left_anti"
        )
        return retained_df.unionByName(self._spread(new_rows))

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        partition_cols = {
            "bucket": bucketing.symbol_bucket(self.buckets),
            "period": self.periods.of(),
        }
        return self._spread(rows).withColumns(partition_cols)

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition to one task per bucket. Spark skips the shuffle for already bucketed rows."""
        return rows.repartition(self.buckets, "symbol")

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        writer = _configure_overwrite(compact_parquet_writer(rows), overwrite_mode)
        bucketing.save_bucketed(self.spark, writer, self.path, self.buckets)

    def _scan(self, schema: StructType) -> DataFrame:
        return bucketing.read_bucketed(self.spark, self.path, schema, self.buckets)


class DerivedSymbolTable(SymbolTable):
    """A Parquet table derived row by row from another symbol table, so it needs no repartition."""

    def _spread(self, rows: DataFrame) -> DataFrame:
        return rows

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        _configure_overwrite(compact_parquet_writer(rows), overwrite_mode).save(
            self.path
        )

    def _scan(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path)


class CsvSymbolTable(SymbolTable):
    """A symbol table stored as CSV files with a header row, each sorted by symbol and date.

    Files are read with ``schema`` if given, otherwise with the schema they were written with.
    If ``keep_keys`` is false, symbol and date are omitted. If ``compress`` is true, files are gzipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int,
        schema: str | None = None,
        periods: PeriodPartitioning | None = None,
        keep_keys: bool = True,
        compress: bool = False,
    ) -> None:
        super().__init__(spark, path, buckets, periods)
        self.schema = schema
        self.compress = compress
        self._left_out = () if keep_keys else BAR_KEY

    def _save(self, rows: DataFrame, overwrite_mode: str) -> None:
        sorted_df = sort_within_symbol_partitions(rows, *_PARTITION_COLUMNS).drop(
            *self._left_out
        )
        _configure_overwrite(csv_writer(sorted_df, self.compress), overwrite_mode).save(
            self.path
        )

    def _scan(self, schema: StructType) -> DataFrame:
        schema = StructType.fromDDL(self.schema) if self.schema else schema
        fields = [field for field in schema if field.name not in self._left_out]
        rows = read_csv(self.spark, self.path, StructType(fields))
        # Spark reads an empty field as null. Saved symbols are never null, so restore the empty string.
        return rows if self._left_out else rows.fillna({"symbol": ""})


def _partition_glob(partition_range: PartitionRange) -> str:
    return f"bucket={{{','.join(map(str, sorted(partition_range)))}}}/period=*"


def _is_partition_in_range(partition_range: PartitionRange, folder: str) -> bool:
    bucket, period = (int(name.partition("=")[2]) for name in folder.split("/")[-2:])
    return bucket in partition_range and period >= partition_range[bucket]


def _configure_overwrite(
    writer: DataFrameWriter, overwrite_mode: str
) -> DataFrameWriter:
    return (
        writer.mode("overwrite")
        .option("partitionOverwriteMode", overwrite_mode)
        .partitionBy(*_PARTITION_COLUMNS)
    )
