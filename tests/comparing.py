"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from orderloom.definitions import load_sql_definition
from orderloom.sources.warehouse import DECLARED_SCHEMAS


def database(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in DECLARED_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_duckdb(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with database(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_parquet_columns(folder: Path) -> set[str]:
    """Return the column names across all Parquet part files under ``folder``."""
    return {
        name
        for path in folder.rglob("part-*.parquet")
        for name in pq.read_schema(path).names
    }


def get_parent_folders(files: Iterable[str]) -> set[str]:
    """Return the names of the files' immediate parent folders."""
    return {file.split("/")[-2] for file in files}


def physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and type(left) is type(right)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows, ignoring order. Floats are compared with a small tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that ``result`` has the same columns and rows as a DuckDB query over the same tables."""
    with database(data_dir) as connection:
        expected = connection.sql(sql)
        assert (
            result.columns == expected.columns
        ), f"found {result.columns}, expected {expected.columns}"
        assert_rows_equal(result, expected.fetchall())


def assert_matches_job_sql(
    result: DataFrame, data_dir: str | Path, job_name: str
) -> None:
    """Assert that ``result`` matches the output of the job's SQL definition."""
    assert_matches_sql(result, data_dir, load_sql_definition(job_name))
