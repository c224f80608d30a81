"""Column and schema helpers. Columns are always resolved by name, never by position."""

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, nanvl, row_number
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, DoubleType, FloatType, StructType

from labscreen.errors import MissingColumnError


def named(name: str) -> Column:
    """Return a quoted column reference, since spreadsheet headers may contain dots and spaces."""
    escaped = name.replace("`", "``")
    return col(f"`{escaped}`")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnError`` listing any missing columns. Case-insensitive, like Spark."""
    present = {column.lower() for column in df.columns}
    missing = [name for name in names if name.lower() not in present]
    if missing:
        raise MissingColumnError(
            f"Missing column {', '.join(missing)}; found {df.columns}"
        )


def rename_columns(
    df: DataFrame, aliases_by_name: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Rename the leftmost column matching each canonical name or one of its aliases.

    Additional matches are dropped. A name with no match raises ``MissingColumnError``.
    """
    names, drop_marker = df.columns, "_surplus_column"
    for name, aliases in aliases_by_name.items():
        matches = [i for i, column in enumerate(names) if column in (name, *aliases)]
        if not matches:
            raise MissingColumnError(f"Missing column {name} ({' or '.join(aliases)})")
        for i in matches:
            names[i] = name if i == matches[0] else drop_marker
    return df if names == df.columns else df.toDF(*names).drop(drop_marker)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match the schema. A cast that would overflow fails."""
    require_columns(df, schema.names)
    return df.to(schema)


def add_null_column(df: DataFrame, name: str, data_type: DataType | str) -> DataFrame:
    """Add an all-null column of the given type."""
    return df.withColumn(name, lit(None).cast(data_type))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_fields = [
        f for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]
    return df.withColumns(
        {f.name: nanvl(named(f.name), lit(None).cast(f.dataType)) for f in float_fields}
    )


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first n rows in the given order, numbered from 1 in ``row_no``.

    Each task keeps its own top n, which avoids a global sort; only the final n rows are numbered.
    """
    window = Window.partitionBy(lit(0)).orderBy(*order_by)
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(row_number().over(window).alias("row_no"), "*")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no job or Python worker to read."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, [], schema)
