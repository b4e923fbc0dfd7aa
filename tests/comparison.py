"""Helpers for comparing Spark results with reference SQL definitions run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from railclock.plans.definitions import build_definition_sql
from railclock.schemas import TABLES


def compute_expected_table(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition against the raw tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path if path.is_file() else path / "*.parquet"
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(build_definition_sql(name)).to_arrow_table()


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            mismatched = [
                name
                for name in actual_row
                if not _is_close(actual_row[name], expected_row[name])
            ]
            assert not mismatched, f"{mismatched} differ:\n{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10)
    return actual == expected
