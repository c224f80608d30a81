"""Skew-aware running aggregates per key, such as over one patient's results for one test.

A plain window sorts all rows of a key in one task, and a pooled patient record can account for a
large share of the data. Hot keys are therefore split into range buckets. Each bucket gets its own
window, combined with the aggregates of the preceding buckets. Other keys use a plain window.
"""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from labscreen.operators.columns import create_literal_df
from labscreen.operators.sizes import materialize_if_large
from labscreen.operators.skew import SAMPLED_ROWS_PER_SLICE, draw


@dataclass(frozen=True)
class RunningAggregate:
    """A mergeable aggregate: ``fold`` aggregates rows, ``combine`` merges two partial results."""

    value: Column
    fold: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> RunningAggregate:
    """Return the running sum of the preceding values, or 0 if there are none."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def running_max(value: Column) -> RunningAggregate:
    """Return the running maximum of the preceding values, or null if there are none."""
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return the running minimum of the preceding values, or null if there are none."""
    return RunningAggregate(value, F.min, least)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    ties: bool = False,
) -> DataFrame:
    """Add the named aggregates, computed over the strictly preceding rows with the same key.

    ``order_cols`` must be non-null and unique within a key. With ``ties``, duplicates are allowed:
    ``order_cols`` must then be one integer column, and tied rows exclude each other.

    The input is computed once and shuffled once.
    """
    df = materialize_if_large(df)
    split_points = _choose_split_points(df, keys, order_cols)
    if not split_points:
        return with_running_aggregates_unskewed(
            df, keys, order_cols, aggregates, ties=ties
        )

    # The sample size bounds the number of split points, and therefore the size of both broadcasts.
    schema = StructType([df.schema[name] for name in keys])
    schema.add("_cuts", ArrayType(StructType([df.schema[name] for name in order_cols])))
    splits_df = create_literal_df(
        df.sparkSession,
        [(*key, points) for key, points in split_points.items()],
        schema,
    )
    max_splits = max(map(len, split_points.values()))
    all_rows, hot_rows = (
        _assign_range_buckets(
            df.join(broadcast(splits_df), list(keys), how), order_cols, max_splits
        )
        for how in ("left", "inner")
    )

    # Any number of rows can tie on a split point. None precedes another, so they can be salted.
    bucket_keys = [*keys, "_piece"]
    salt = when(col("_piece") % 2 == 1, spark_partition_id())
    window = _preceding_window([*bucket_keys, "_scatter"], order_cols, ties)
    partials = all_rows.withColumn("_scatter", salt).withColumns(
        {name: agg.fold(agg.value).over(window) for name, agg in aggregates.items()}
    )
    joined = partials.join(
        broadcast(_aggregate_preceding_buckets(hot_rows, keys, aggregates)),
        bucket_keys,
        "left",
    )
    combined = {
        name: agg.combine(col(f"_carried.{name}"), col(name))
        for name, agg in aggregates.items()
    }
    return joined.withColumns(combined).select(*df.columns, *aggregates)


def with_running_aggregates_unskewed(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    ties: bool = False,
) -> DataFrame:
    """Add running aggregates without skew handling. Input partitioned by key is not reshuffled."""
    window = _preceding_window(keys, order_cols, ties)
    return df.withColumns(
        {
            name: agg.combine(lit(None), agg.fold(agg.value).over(window))
            for name, agg in aggregates.items()
        }
    )


def _preceding_window(
    partition_cols: Sequence[str], order_cols: Sequence[str], ties: bool
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    frame = window.rangeBetween if ties else window.rowsBetween
    return frame(Window.unboundedPreceding, -1)


def _choose_split_points(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> dict[tuple, list[tuple]]:
    """Return ascending split points that divide each hot key into buckets of similar size."""
    samples_by_key = defaultdict(list)
    for row in draw(df, [*keys, *order_cols]):
        samples_by_key[row[: len(keys)]].append(row[len(keys) :])
    return {
        key: sorted(
            set(sorted(samples)[SAMPLED_ROWS_PER_SLICE::SAMPLED_ROWS_PER_SLICE])
        )
        for key, samples in samples_by_key.items()
        if len(samples) >= 2 * SAMPLED_ROWS_PER_SLICE
    }


def _assign_range_buckets(
    df: DataFrame, order_cols: Sequence[str], max_splits: int
) -> DataFrame:
    """Replace the split points in ``_cuts`` with a bucket ID in ``_piece``.

    The ID is 2k past k split points, 2k + 1 exactly on the next one, and null for unsplit keys.
    """
    sort_key = struct(*order_cols)
    n_preceding = col("_passed")
    df = df.withColumn("_passed", lit(0))
    # Binary search. Each step uses a one-row generator to stop the optimizer from collapsing the
    # projections into an expression that triples in size with every step.
    for bit in reversed(range(max_splits.bit_length())):
        probe_index = n_preceding + (1 << bit)
        next_index = when(try_element_at("_cuts", probe_index) < sort_key, probe_index)
        df = df.withColumn("_passed", explode(array(coalesce(next_index, n_preceding))))

    on_split_point = equal_null(get("_cuts", n_preceding), sort_key).cast("int")
    bucket_id = when(isnotnull("_cuts"), 2 * n_preceding + on_split_point)
    return df.withColumn("_piece", bucket_id).drop("_cuts", "_passed")


def _aggregate_preceding_buckets(
    bucketed: DataFrame, keys: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the aggregates of all preceding buckets for each bucket of a hot key."""
    bucket_totals = bucketed.groupBy(*keys, "_piece").agg(
        *(agg.fold(agg.value).alias(name) for name, agg in aggregates.items())
    )
    window = _preceding_window(keys, ["_piece"], ties=False)
    prefix_aggs = [
        agg.fold(name).over(window).alias(name) for name, agg in aggregates.items()
    ]
    return bucket_totals.select(*keys, "_piece", struct(*prefix_aggs).alias("_carried"))
