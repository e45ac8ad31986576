"""Helpers to compare a job's result with its reference SQL and to inspect its query plan."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from freightloom.catalog import load_reference_sql


def run_duckdb_query(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"create view {path.stem} as from read_parquet('{files}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(result: DataFrame, job_name: str, data_dir: str | Path) -> None:
    """Assert that the schema and rows match the job's reference SQL, ignoring row order."""
    assert_same_table(
        result.toArrow(), run_duckdb_query(data_dir, load_reference_sql(job_name))
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables are equal, ignoring row order and comparing floats with a tolerance."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _get_sorted_rows(actual), _get_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "list" if pa.types.is_list(field.type) else str(field.type))
        for field in table.schema
    ]


def _get_sorted_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        n
        for n, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[n] is None, row[n]) for n in non_float_indices]
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
