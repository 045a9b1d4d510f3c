"""Helpers for comparing Spark results with reference SQL queries and with each other."""

from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from holderscope.definitions import build_sql_definition


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the raw tables in a source folder."""
    with duckdb.connect(config={"memory_limit": "4GB"}) as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the named SQL definition against a source folder."""
    return run_sql(build_sql_definition(name), folder)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is final once an action has run on ``df``."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and using a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.schema.names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null() == expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col == expected_col, f"values differ in {name}"
