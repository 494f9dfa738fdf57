"""Helpers for comparing a job's output with its reference SQL query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
from numpy.testing import assert_allclose
from pyspark.sql import DataFrame

from sojourn.crosscheck import sql_for


def run_sql(data_dir: Path | str, query: str) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir: Path | str, query_name: str) -> list[dict]:
    return run_sql(data_dir, sql_for(query_name)).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.null_count == expected_col.null_count, field.name
            assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                i
                for i, pair in enumerate(zip(actual_col, expected_col))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, query_name: str
) -> None:
    assert_same_table(result_df.toArrow(), run_sql(data_dir, sql_for(query_name)))
