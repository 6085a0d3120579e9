"""Exact deduplication by MSD radix partitioning. Equality is decided on bytes, never on hashes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, lit

from barframe.llm.groups import with_group_aggregates
from barframe.llm.rows import (
    pack_row,
    fetch_full_rows,
    select_with_row_key,
    row_key,
    save_with_row_ids,
    unpack_row,
)
from barframe.llm.text import normalise_whitespace, text_or_empty

# Texts that share a long prefix are usually identical, so the digit width grows by this factor
# on each pass. Four passes then cover a megabyte.
_WIDTH_GROWTH_FACTOR = 16


def find_exact_duplicates(
    docs_df: DataFrame, first_digit_bytes: int = 256
) -> DataFrame:
    """Return every row with ``keep_id``, ``group_size`` and ``kept`` added and ``text`` dropped.

    Texts are compared after collapsing each run of whitespace to one space. Rows are first grouped
    by length. Each pass splits the groups on the next radix digit (a run of bytes) and resolves
    those with a single row or no bytes left. Only the unread bytes of the remaining rows go to the
    next pass. Counting uses partial aggregation and salting, so groups may be of any size.

    Exactly one row per group is kept, even among fully identical rows: the one with the smallest
    ``doc_id``, nulls last. A null text equals the empty string, and texts are compared in full.
    Empty input returns an empty result. Existing columns with the output names are overwritten.
    """
    if first_digit_bytes < 1:
        raise ValueError("first_digit_bytes must be at least 1")
    pending_df = docs_df.select(
        pack_row(docs_df, without="text"),
        row_key(docs_df).alias("_key"),
        lit(None).cast("long").alias("_serial"),
        normalise_whitespace(text_or_empty()).cast("binary").alias("_unread"),
    ).withColumn("_group", length("_unread"))

    result_df, digit_bytes = None, first_digit_bytes
    while result_df is None or not pending_df.isEmpty():
        split_df = save_with_row_ids(
            _split_groups(pending_df, digit_bytes), "radix-pass"
        )
        resolved_df = unpack_row(
            split_df.filter("_unread IS NULL"), "keep_id", "group_size", "kept"
        )
        result_df = (
            resolved_df if result_df is None else result_df.unionByName(resolved_df)
        )
        pending_df = split_df.filter("_unread IS NOT NULL")
        digit_bytes = min(digit_bytes * _WIDTH_GROWTH_FACTOR, 2**30)
    return result_df


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return fetch_full_rows(
        docs_df,
        find_exact_duplicates(select_with_row_key(docs_df, "doc_id", "text")).filter(
            "kept"
        ),
    )


def _split_groups(rows: DataFrame, digit_bytes: int) -> DataFrame:
    """Split each group on its next ``digit_bytes`` bytes. Resolved rows get a null ``_unread``.

    Each new group is keyed by its first row. Identical rows differ only in the ``_serial`` assigned
    when a pass is saved, so a multi-row group is not resolved until its rows have one.
    """
    digits_df = rows.selectExpr(
        "_row",
        "struct(_key, _serial) AS _self",
        f"struct(_group, substring(_unread, 1, {digit_bytes}) AS digit) AS _branch",
        f"substring(_unread, {digit_bytes + 1}) AS _unread",
    )
    counted_df = with_group_aggregates(
        digits_df,
        "_branch",
        [count("*").alias("_size"), F.min("_self").alias("_first")],
        spread_by=col("_self"),
        having="_size > 1",
    )
    is_pending = "_size > 1 AND (length(_unread) > 0 OR _self._serial IS NULL)"
    return counted_df.selectExpr(
        "_row",
        "_self._key",
        "_first AS _group",
        f"if({is_pending}, _unread, NULL) AS _unread",
        "coalesce(_first, _self)._key.doc_id AS keep_id",
        "coalesce(_size, 1) AS group_size",
        "_first IS NULL OR _first = _self AS kept",
    )
