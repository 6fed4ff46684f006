"""Helpers for comparing Spark and DuckDB results over the same data directory."""

import math

import duckdb
import pyarrow as pa

from routehealth.schemas import TABLE_SCHEMAS


def run_duckdb_query(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, ignoring row order and floating-point error."""
    assert _schema_signature(actual) == _schema_signature(expected)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        for row_index, pair in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _values_match(*pair), [
                table.slice(row_index, 1).to_pylist() for table in (actual, expected)
            ]


def _schema_signature(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
