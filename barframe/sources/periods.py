"""Time-based partitioning that separates recent rows from historical rows."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from barframe.sources.bucketing import bucket_filter, symbol_bucket
from barframe.sources.files import FileSystemClient

# Maps each selected bucket to its start period; that period and all later ones are in range.
PartitionRange = Mapping[int, int]

BASE_PERIOD = 0
_MAX_PERIOD = 1_000_000_000
# Later dates all fall into the last period, so a mistyped year cannot create thousands of files.
_MONTHLY_PARTITION_YEARS = 10


class PeriodPartitioning:
    """Assigns period 0 to rows before a start month and a monthly period (e.g. 202412) to the rest.

    New periods are added over time, so new bars never force old files to be rewritten. Until
    :meth:`start_at` has been called, or without a ``metadata_path``, all rows are in period 0.
    """

    def __init__(self, spark: SparkSession, metadata_path: str | None = None) -> None:
        self._spark = spark
        self._record_path = metadata_path

    def start_at(self, start_date_df: DataFrame) -> None:
        """Set the start month from a single ``date`` row. Tables must then be overwritten."""
        first_month = start_date_df.selectExpr(_year_month_expr("date")).first()[0]
        FileSystemClient(self._spark).write_record(
            self._record_path, {"first_month": first_month or _MAX_PERIOD}
        )

    def of(self, date_expr: str = "date") -> Column:
        """Return the period for a date expression."""
        metadata = self._record_path and FileSystemClient(self._spark).read_record(
            self._record_path
        )
        first_month = metadata["first_month"] if metadata else _MAX_PERIOD
        month_expr = _year_month_expr(date_expr)
        last_month = first_month + 100 * _MONTHLY_PARTITION_YEARS
        return expr(
            f"IF({month_expr} < {first_month}, {BASE_PERIOD}, least({month_expr}, {last_month}))"
        )

    def reach(
        self, rows: DataFrame, date_expr: str, num_buckets: int
    ) -> PartitionRange:
        """Return the partition range affected by ``rows``: each bucket with its earliest period."""
        return dict(
            rows.groupBy(symbol_bucket(num_buckets))
            .agg(F.min(self.of(date_expr)))
            .collect()
        )


def full_partition_range(buckets: Iterable[int]) -> PartitionRange:
    """Return a partition range covering all periods of the given buckets."""
    return dict.fromkeys(buckets, BASE_PERIOD)


def partition_filter(partition_range: PartitionRange) -> Column:
    """Build a predicate on the ``bucket`` and ``period`` partition columns for the given range."""
    condition = lit(False)
    for start_period in set(partition_range.values()):
        buckets = [
            bucket
            for bucket, period in partition_range.items()
            if period == start_period
        ]
        condition |= bucket_filter(buckets) & expr(f"period >= {start_period}")
    return condition


def _year_month_expr(date_expr: str) -> str:
    return f"year({date_expr}) * 100 + month({date_expr})"
