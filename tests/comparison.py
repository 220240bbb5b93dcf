"""Helpers for comparing Spark results with reference SQL queries run in DuckDB."""

import math
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from rowgate.sources.tables import TABLE_COLUMNS


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run `sql` with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_COLUMNS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return a multiset of row tuples, with UTC timestamps and floats to ten significant digits."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return Counter(_normalize_value(row) for row in table.to_pylist())


def assert_same_rows(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names and rows match, ignoring row order."""
    assert actual.columns == list(expected.schema.names)
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {str(unexpected[:3])[:800]}; "
        f"{len(missing)} missing rows, such as {str(missing[:3])[:800]}"
    )


def _normalize_value(value: object) -> object:
    match value:
        case dict():
            return tuple(map(_normalize_value, value.values()))
        case list():
            return tuple(map(_normalize_value, value))
        case float():
            return "NaN" if math.isnan(value) else float(f"{value:.10g}")
        case datetime():
            return value.replace(tzinfo=None)
    return value
