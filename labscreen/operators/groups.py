"""Per-group selection and counts. Partial aggregation reduces skewed groups before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, max_by, struct


def get_last_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the last row of each group, ordered by ``order_cols`` with nulls first."""
    payload = struct(*(name for name in df.columns if name not in keys))
    last_rows = df.groupBy(*keys).agg(
        max_by(payload, struct(*order_cols)).alias("_picked")
    )
    return last_rows.select(*keys, "_picked.*")


def n_rows(name: str = "n_rows") -> Column:
    """Return a row count aggregate aliased as ``name``."""
    return count(lit(1)).alias(name)
