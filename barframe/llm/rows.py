"""Helpers for keying rows with null or duplicate ids and for preserving the caller's columns.

Operators pack the caller's columns into a single ``_row`` struct to avoid name collisions with
their own columns. They work on narrow projections and join the text back once, at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType, NumericType, StringType

from barframe.llm.groups import with_group_row_number, uniform
from barframe.sources.scratch import materialise


def pack_row(rows: DataFrame, without: str | None = None) -> Column:
    """Pack all columns, optionally excluding one, into a ``_row`` struct."""
    return struct(
        *(_quoted_column(name) for name in rows.columns if name != without)
    ).alias("_row")


def unpack_row(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Flatten ``_row`` and append ``result_columns``, which replace fields of the same name."""
    names = [
        name
        for name in rows.schema["_row"].dataType.names
        if name.lower() not in result_columns
    ]
    return rows.select(
        *(col("_row")[name].alias(name) for name in names), *result_columns
    )


def row_hash(rows: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of their types."""
    hash_inputs = []
    for field in rows.schema:
        column = _quoted_column(field.name)
        is_primitive = isinstance(field.dataType, (NumericType, StringType, BinaryType))
        hash_inputs += [
            column.isNull(),
            column if is_primitive else column.cast("string"),
        ]
    return xxhash64(*hash_inputs)


def row_key(docs: DataFrame) -> Column:
    """Return a key shared only by identical rows. It sorts by ``doc_id``, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"), "doc_id", row_hash(docs).alias("hash")
    )


def select_with_row_key(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the ``_key`` join key that :func:`fetch_full_rows` requires."""
    return docs.select(*columns, row_key(docs).alias("_key"))


def fetch_full_rows(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` for each row of ``keys_df``, joined on ``_key``.

    Identical documents are deduplicated before the shuffle to avoid join fan-out and
    data skew.
    """
    # A materialised key has nullable fields. Cast up front, as a cast in the join adds a shuffle.
    key = row_key(docs).cast(keys_df.schema["_key"].dataType).alias("_key")
    distinct_df = docs.select(key, pack_row(docs)).dropDuplicates(["_key"])
    return unpack_row(keys_df.select("_key").join(distinct_df.hint("merge"), "_key"))


def save_with_row_ids(rows: DataFrame, purpose: str) -> DataFrame:
    """Add a unique ``_serial`` id and materialise the rows, so ids are stable across retries."""
    return materialise(
        rows.withColumn("_serial", monotonically_increasing_id()), purpose
    )


def with_random_key(rows: DataFrame, seed: int) -> DataFrame:
    """Replace ``_hash`` with a random 64-bit key, ``_lot``, in materialised rows with a ``_serial``.

    Rows with the same hash are numbered first so that they get different keys. Since these rows are
    interchangeable, the result depends only on the data and the seed, not on the partitioning.
    """
    numbered_df = with_group_row_number(
        rows, ["_hash"], uniform(xxhash64("_serial")), ["_serial"]
    )
    random_key = xxhash64(lit(seed), "_hash", "_number")
    return numbered_df.withColumn("_lot", random_key).drop("_hash", "_number", "_total")


def _quoted_column(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
