"""Helpers for comparing query results with reference SQL and expected rows."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tacit.plans.definitions import load_sql_definitions
from tacit.sources.versions import VersionedFolder


def read_table_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_published_rows(spark, output_dir, table_name):
    """Collect a table's rows from the current version of an output folder."""
    return VersionedFolder(spark, str(output_dir)).current().table(table_name).collect()


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring row order and comparing floats with a tolerance."""

    def sort_key(row):
        return repr(
            [
                f"{value + 0.0:.6g}" if isinstance(value, float) else value
                for value in row
            ]
        )

    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-9, abs=1e-9)
            if isinstance(value, float)
            else value
        )

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == [approx_if_float(value) for value in expected_row]


def assert_matches_definition(result_df, query_name, data_dir):
    """Assert that the columns and rows match the named SQL definition, run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
        expected = conn.sql(load_sql_definitions()[query_name])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
