"""Pivot outcomes to a wide table with one row per patient and one column per test.

Test codes make poor column names: they contain spaces and dots, and some differ only in case.
Columns are numbered instead, with the test code stored in column metadata, which Parquet preserves.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    get,
    isnotnull,
    lit,
    map_from_entries,
    struct,
)
from pyspark.sql.types import StructType

from labscreen.functions.verdicts import fill_null_label
from labscreen.operators.columns import create_literal_df
from labscreen.operators.follow_up import get_latest_results


def pivot_outcomes(
    decoded: DataFrame, catalog: DataFrame, max_tests: int = 10_000
) -> DataFrame:
    """Pivot each patient's latest outcome per test: the verdict, 'none', or null if untested.

    Query planning is slow on very wide tables, so exceeding ``max_tests`` raises ``ValueError``.
    """
    codes = sorted(code for (code,) in catalog.select("an_code").head(max_tests + 1))
    if len(codes) > max_tests:
        raise ValueError(
            f"Over max_tests={max_tests} tests are too many for a column each"
        )
    test_indices = create_literal_df(
        decoded.sparkSession, enumerate(codes), "number int, an_code string"
    )
    map_entry = struct("number", fill_null_label("verdict"))
    outcomes = (
        get_latest_results(decoded)
        .join(broadcast(test_indices), "an_code")
        .groupBy("pat_code")
        .agg(map_from_entries(collect_list(map_entry)).alias("outcomes"))
    )
    schema = StructType().add("pat_code", "long")
    columns = ["pat_code"]
    for index, code in enumerate(codes):
        schema.add(f"test_{index:04d}", "string", metadata={"an_code": code})
        columns.append(f"outcomes[{index}] AS test_{index:04d}")
    return outcomes.selectExpr(*columns).to(schema)


def get_matrix_column_mapping(matrix: DataFrame) -> dict[str, str]:
    """Return a mapping from matrix column names to test codes."""
    return {
        f.name: f.metadata["an_code"] for f in matrix.schema if "an_code" in f.metadata
    }


def unpivot_outcomes(matrix: DataFrame) -> DataFrame:
    """Unpivot a matrix to ``pat_code``, ``an_code`` and ``outcome``, dropping null outcomes."""
    column_mapping = get_matrix_column_mapping(matrix)
    codes = lit(list(column_mapping.values())).cast("array<string>")
    exploded = matrix.selectExpr(
        "pat_code",
        f"posexplode(CAST(array({', '.join(column_mapping)}) AS array<string>)) AS (number, outcome)",
    )
    non_null = exploded.filter(isnotnull("outcome"))
    return non_null.select("pat_code", get(codes, "number").alias("an_code"), "outcome")
