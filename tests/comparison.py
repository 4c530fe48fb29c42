"""Helpers for comparing Spark results with DuckDB results or with each other, ignoring row order."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TABLES = (
    "trips",
    "trip_deliveries",
    "zones",
    "zone_csv_lines",
    "trip_csv_lines",
    "trip_messages",
)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with the tables in the data directory registered as views."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def _to_arrow_table(data: DataFrame | pa.Table) -> pa.Table:
    return data.toArrow() if isinstance(data, DataFrame) else data


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by exactly comparable columns, then by doubles rounded to ignore differences between engines."""
    exact_columns = {
        field.name: table[field.name]
        for field in table.schema
        if not pa.types.is_list(field.type)
    }
    rounded_columns = {
        name: pc.round(exact_columns.pop(name), 5)
        for name in list(exact_columns)
        if exact_columns[name].type == pa.float64()
    }
    sort_keys = pa.table(exact_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def _format_type(kind: pa.DataType) -> str:
    return f"list of {kind.value_type}" if pa.types.is_list(kind) else str(kind)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles are compared within a tolerance."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert actual.column_names == expected.column_names
    assert list(map(_format_type, actual.schema.types)) == list(
        map(_format_type, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    for name, left, right in zip(
        actual.column_names,
        _sort_for_comparison(actual).columns,
        _sort_for_comparison(expected).columns,
    ):
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(pc.list_value_length(right)), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if left.type == pa.float64():
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-8, atol=1e-8, err_msg=name
            )
        else:
            assert left.to_pylist() == right.to_pylist(), name
