"""Run SQL against a snapshot in DuckDB and compare results, ignoring row order by default."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.definitions import with_star_views

SNAPSHOT_TABLES = (
    "app_log",
    "song_catalog",
    "log_lines",
    "song_files",
    "stored_songplays",
    "stored_users",
)


def run_sql(snapshot_dir: Path | str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SNAPSHOT_TABLES:
            connection.execute(
                f"CREATE TABLE {table_name} AS SELECT * FROM '{snapshot_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def select(snapshot_dir: Path | str, sql: str) -> list[tuple]:
    """Run a SELECT with the star schema views available and return its rows."""
    return to_tuples(run_sql(snapshot_dir, with_star_views(sql)))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> list[tuple]:
    """Build a null- and NaN-safe sort key. Floats are compared last so that rounding errors rarely reorder rows."""
    non_float_keys = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [[isinstance(value, float) for value in row], non_float_keys, float_keys]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    ordered: bool = False,
) -> None:
    actual_rows = to_tuples(actual) if isinstance(actual, DataFrame) else list(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result_df: DataFrame, snapshot_dir: Path | str, sql: str, ordered: bool = False
) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL query result."""
    actual = result_df.toArrow()
    expected = run_sql(snapshot_dir, sql)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(to_tuples(actual), to_tuples(expected), ordered)
