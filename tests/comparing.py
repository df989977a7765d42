"""Helpers to compare results regardless of row order and to run the jobs' reference SQL in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from storelens import statements
from storelens.sources.tables import SCHEMAS

# Maps jobs with free-text or unspecified columns to the SQL statement that covers their remaining columns.
PARTIAL_SQL_STATEMENTS = {
    "analysis_context_export": "context_summaries",
    "behavior_metric_rows": "behavior_long_rows",
    "cro_candidates": "candidate_rankings",
    "open_tracking_gaps": "warning_streaks",
    "source_run_manifest": "fetch_summaries",
}


def run_statement(name: str, input_dir: str) -> pa.Table:
    """Run the named SQL statement in DuckDB against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(input_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statements.build_statement(name)).to_arrow_table()


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    if isinstance(value, float):
        return (1, float(f"{value:.8g}"))
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9)
    return left == right


def to_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as row tuples in ascending order, nulls first."""
    result = result.select(list(columns)) if columns else result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results contain the same multiset of rows, within floating-point tolerance."""
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def has_sql_statement(job: str) -> bool:
    """Return whether the job has a reference SQL statement."""
    return statements.exists(PARTIAL_SQL_STATEMENTS.get(job, job))


def assert_matches_statement(job: str, result: pa.Table, input_dir: str) -> None:
    """Assert that a job's schema and rows match the result of its reference SQL statement."""
    expected = run_statement(PARTIAL_SQL_STATEMENTS.get(job, job), input_dir)
    actual = (
        result.select(expected.column_names)
        if job in PARTIAL_SQL_STATEMENTS
        else result
    )
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"found {actual.schema}, expected {expected.schema}"
    assert_same_rows(actual, expected)
