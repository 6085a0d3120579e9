"""Storage layout for all pipeline outputs, and status tracking for each stage."""

import datetime
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from barframe.operators.charts import CHARTS
from barframe.schemas import VIEW_SCHEMAS
from barframe.sources.bucketing import resolve_bucket_count
from barframe.sources.files import FileSystemClient
from barframe.sources.periods import PeriodPartitioning, PartitionRange
from barframe.sources.raw_stage import RawStage
from barframe.sources.symbol_table import (
    CsvSymbolTable,
    DerivedSymbolTable,
    SymbolTable,
)


@dataclass(frozen=True)
class Options:
    """Warehouse configuration, set at creation and persisted with the warehouse.

    - ``time_zone`` is used to convert timestamps to trading dates.
    - ``extra_columns`` maps additional input columns to their SQL types. They are passed through to
      the export, and a row whose source has such a column but no value in it is incomplete.
    - ``export_keys`` keeps symbol and date in the export.
    - ``refreshable`` saves the state needed for incremental refreshes and stores recent months in
      separate partitions. Without it, each output holds a symbol's whole series in one file.
    - ``compress_csv`` gzips the views and the export, which otherwise take most of the space.
    """

    time_zone: str = "UTC"
    extra_columns: dict[str, str] = field(default_factory=dict)
    export_keys: bool = False
    refreshable: bool = True
    compress_csv: bool = False


class StageLog:
    """Tracks each stage's ``state`` in a JSON status record.

    A stage is ``running``, ``stopped``, ``failed`` or ``finished``. A stopped or finished stage
    becomes ``stale`` when its input changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystemClient(spark)
        self._folder = folder

    def record(self, stage: str, state: str, **details: Any) -> None:
        """Overwrite a stage's status record."""
        now = datetime.datetime.now(datetime.timezone.utc).isoformat()
        record = {"state": state, "at": now, **details}
        self._files.write_record(f"{self._folder}/{stage}.json", record)

    def read(self, stage: str) -> dict[str, Any]:
        """Return a stage's status record. A stage that never started is ``pending``."""
        return self._files.read_record(f"{self._folder}/{stage}.json") or {
            "state": "pending"
        }

    def state(self, stage: str) -> str:
        """Return a stage's current state."""
        return self.read(stage)["state"]


class Warehouse:
    """The saved stages, views, chart data and export under one root folder.

    ``buckets`` is required to create a warehouse. An existing one loads its saved bucket count and
    options and rejects conflicting values; use :func:`barframe.plans.refresh.compact` to rebucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        options: Options | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.buckets = buckets = resolve_bucket_count(spark, root, buckets)
        self.options = self._settle_options(options)
        self.periods = periods = PeriodPartitioning(spark, f"{root}/periods.json")
        self.log = StageLog(spark, f"{root}/status")
        self.raw = RawStage(spark, f"{root}/raw", buckets, periods)
        self.clean = SymbolTable(spark, f"{root}/clean", buckets, periods)
        self.features = SymbolTable(spark, f"{root}/features", buckets, periods)
        self.training = SymbolTable(spark, f"{root}/training", buckets, periods)
        csv_kwargs = {"periods": periods, "compress": self.options.compress_csv}
        self.views = {
            name: CsvSymbolTable(
                spark, f"{root}/views/{name}", buckets, schema, **csv_kwargs
            )
            for name, schema in VIEW_SCHEMAS.items()
        }
        self.charts = {
            name: DerivedSymbolTable(spark, f"{root}/charts/{name}", buckets, periods)
            for name in CHARTS
        }
        self.export = CsvSymbolTable(
            spark,
            f"{root}/export",
            buckets,
            keep_keys=self.options.export_keys,
            **csv_kwargs,
        )
        self.refused_files_path = f"{root}/refused_files"

    def reach(self, rows: DataFrame, date_expr: str) -> PartitionRange:
        """Return the partitions that may contain the symbols in ``rows`` from ``date_expr`` on."""
        return self.periods.reach(rows, date_expr, self.buckets)

    def tables(self) -> dict[str, DataFrame]:
        """Return the saved clean, feature and training stages and the four views, keyed by name."""
        stages = {
            "clean": self.clean,
            "features": self.features,
            "training": self.training,
        }
        return {name: table.read() for name, table in {**stages, **self.views}.items()}

    def create_temp_views(self) -> None:
        """Register the current snapshot of :meth:`tables` as temporary views in this session."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def _settle_options(self, requested: Options | None) -> Options:
        fs = FileSystemClient(self.spark)
        path = f"{self.root}/options.json"
        record = fs.read_record(path)
        options = Options(**record) if record else requested or Options()
        if requested not in (None, options):
            raise ValueError(f"{self.root} was made with {options}")
        if not record:
            fs.write_record(path, asdict(options))
        return options
