"""Order-insensitive row comparisons, with a tolerance for floating-point summation order."""

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "INTEGER": "int",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "TIMESTAMP": "timestamp_ntz",
}


def run_sql(statement: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over ``data_dir`` and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        result = connection.execute(statement)
        dtypes = [(column[0], str(column[1])) for column in result.description]
        rows = result.fetchall()
    return [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in dtypes
    ], rows


def assert_matches_sql(actual: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the SQL result's column names, types and rows."""
    dtypes, rows = run_sql(statement, data_dir)
    assert actual.dtypes == dtypes
    assert_rows(actual, rows)


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows in any order, counting duplicates."""
    actual_counts = Counter(
        map(_to_hashable, rows_of(actual) if isinstance(actual, DataFrame) else actual)
    )
    expected_counts = Counter(map(_to_hashable, expected))
    unexpected = sorted((actual_counts - expected_counts).elements(), key=_sort_key)
    missing = sorted((expected_counts - actual_counts).elements(), key=_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"Not expected: {unexpected[:3]}. Not found: {missing[:3]}"
    for got, want in zip(unexpected, missing, strict=True):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} is not {want}"


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples via Arrow, which keeps timestamps timezone-naive."""
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def _to_hashable(row: Iterable) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in row)


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    return got == want
