"""Builders for small synthetic test tables."""

import datetime
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from barframe.schemas import INPUT_SCHEMAS

CLEAN_BARS_SCHEMA = (
    "symbol STRING, date DATE, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
    "adj_close DOUBLE, volume DOUBLE"
)
NOON = datetime.datetime(2025, 1, 2, 12, tzinfo=datetime.timezone.utc)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<DOUBLE>": pa.list_(pa.float64()),
}

day = datetime.date.fromisoformat


def arrow_table(rows: Iterable[Mapping | tuple], schema: str) -> pa.Table:
    """Build an Arrow table from dicts or tuples; ``schema`` is DDL or an input table name."""
    fields = [field.split() for field in INPUT_SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    names = arrow_schema.names
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: str
) -> DataFrame:
    """Build a DataFrame from the same arguments as :func:`arrow_table`."""
    return spark.createDataFrame(arrow_table(rows, schema))


def write_data_folder(folder: str, **tables: Iterable[Mapping | tuple]) -> None:
    """Write every input table as Parquet; omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(tables.get(name, ()), name), f"{folder}/{name}.parquet"
        )


def weekdays(count: int, start: str = "2024-01-01") -> list[datetime.date]:
    """Return ``count`` consecutive weekdays (Monday to Friday) from ``start``."""
    return list(pd.bdate_range(start, periods=count).date)


def make_bar(
    seq: int, date: Any, close: float | None, volume: float = 100, **overrides: Any
) -> dict:
    """Build a bar for symbol ``A`` with all prices equal to ``close``, then apply ``overrides``."""
    prices = dict.fromkeys(("open", "high", "low", "close", "adj_close"), close)
    fields = {
        "seq": seq,
        "received_at": NOON,
        "symbol": "A",
        "date": date,
        "volume": volume,
    }
    return {**prices, **fields, **overrides}


def series(
    closes: Sequence[float],
    first_seq: int = 0,
    start: str = "2024-01-01",
    **overrides: Any,
):
    """Build raw bars on consecutive weekdays, each with a high-low range of 2."""
    return [
        make_bar(
            seq, str(date), close, **{"high": close + 1, "low": close - 1, **overrides}
        )
        for seq, (date, close) in enumerate(
            zip(weekdays(len(closes), start), closes), first_seq
        )
    ]


def make_clean_df(spark: SparkSession, bars: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the clean-stage schema from raw bars that need no cleaning."""
    return table(
        spark, [{**row, "date": day(row["date"])} for row in bars], CLEAN_BARS_SCHEMA
    )


def columns(rows: DataFrame, *order_by: str) -> dict[str, list]:
    """Collect a DataFrame into lists by column, sorted by ``order_by`` (default: date)."""
    return (
        rows.toArrow()
        .sort_by([(name, "ascending") for name in order_by or ["date"]])
        .to_pydict()
    )
