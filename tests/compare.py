"""Helpers for comparing Spark and DuckDB results, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = {
        name: table[name] for name in table.column_names if name not in float_columns
    }
    sort_keys |= {name: table[name] for name in float_columns}
    indices = pc.sort_indices(
        pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
    )
    return table.take(indices)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float summation error."""
    actual, expected = (
        _sort_rows(table.toArrow() if isinstance(table, DataFrame) else table)
        for table in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                1e-9,
                1e-9,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert left.equals(right), f"values of {name} differ"
