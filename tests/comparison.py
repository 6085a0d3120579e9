"""Helpers for running the reference SQL and comparing Spark results with expected tables."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from barframe.queries.catalogue import load_sql_definition
from barframe.schemas import INPUT_SCHEMAS

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9


def run_reference_sql(
    name: str, data_dir: str, raw_bars: str | None = None
) -> pa.Table:
    """Run the named SQL definition in DuckDB against a data folder.

    ``raw_bars`` optionally names another definition whose result replaces that table.
    """
    with duckdb.connect() as connection:
        for table in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        override_cte = (
            f"WITH raw_bars AS MATERIALIZED ({load_sql_definition(raw_bars)})"
            if raw_bars
            else ""
        )
        return pa.table(
            connection.sql(f"{override_cte} FROM ({load_sql_definition(name)})")
        )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and within float tolerance."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                RELATIVE_TOLERANCE,
                ABSOLUTE_TOLERANCE,
                err_msg=name,
            )
        else:
            mismatches = [
                (a, b)
                for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if a != b
            ]
            assert (
                not mismatches
            ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[0]}"


def _sort_rows(rows: DataFrame | pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that rounding errors cannot change the order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    fields = [field for field in table.schema if not pa.types.is_nested(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
