"""Helpers for comparing Spark results against reference SQL and against each other."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from boxledger.statements import render_statement

# Unrounded results of floating-point sums and products. All other numbers must match exactly.
APPROXIMATE_COLUMNS = {
    "daily_distance_fill": {"km"},
    "emission_estimate": {"nox_kg", "pm_kg"},
    "firmware_fault_rates": {"mean_volts"},
    "monthly_driving_index": {"driving_index"},
    "revocation_survival": {"survival"},
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB, with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return conn.sql(sql).to_arrow_table()


def run_statement(name: str, data_dir: str, **settings: str) -> list[dict]:
    """Run one of the library's SQL statements and return its rows."""
    return run_sql(render_statement(name, **settings), data_dir).to_pylist()


def assert_matches_statement(
    result: DataFrame | pa.Table, name: str, data_dir: str, **settings: str
) -> None:
    """Assert that ``result`` has the same columns, types and rows as the SQL statement ``name``."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(render_statement(name, **settings), data_dir)
    assert_same_table(actual, expected, APPROXIMATE_COLUMNS.get(name, set()))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    assert_same_table(actual_df.toArrow(), expected_df.toArrow())


def assert_same_table(
    actual: pa.Table, expected: pa.Table, approx_columns=frozenset()
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.name not in approx_columns and not pa.types.is_nested(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column in actual.column_names:
        if actual[column].equals(expected[column]):
            continue
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[column], expected[column])
        ):
            expected_value = expected_value.as_py()
            if column in approx_columns and expected_value is not None:
                expected_value = pytest.approx(expected_value, rel=1e-9, abs=1e-9)
            assert actual_value.as_py() == expected_value, (
                column,
                actual_value,
                expected.slice(i, 1).to_pylist(),
            )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. Unlike capturing the output of ``explain``, this is thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def _get_column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [(field.name, _normalise_type(field.type)) for field in table.schema]


def _normalise_type(data_type: pa.DataType) -> object:
    if pa.types.is_list(data_type):
        return [_normalise_type(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return [(field.name, _normalise_type(field.type)) for field in data_type]
    return str(data_type)
