"""Helpers for comparing Spark results with each other and with the reference SQL queries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cartloom import definitions


def run_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a SQL statement in DuckDB, registering each Parquet file or directory in ``data_dir`` as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def run_reference_query(
    name: str, data_dir: str | Path, select: str = "FROM result"
) -> pa.Table:
    """Run the named reference query on ``data_dir``, exposing it to ``select`` as the ``result`` CTE."""
    return run_sql(
        data_dir, f"WITH result AS ({definitions.build_sql_statement(name)}) {select}"
    )


def rows(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Return the rows as tuples, sorted by non-float values first so the order is robust to floating-point error."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def assert_same_rows(actual, expected) -> None:
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in table.schema]
        for table in (actual_table, expected)
    )
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    assert_same_rows(actual_table, expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
