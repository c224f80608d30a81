"""Joins that handle skewed keys, such as the patient code shared by anonymous customers.

Hot keys are detected from a small random sample. As in Spark's range partitioning, sampling only
affects how the work is partitioned: every row is processed, and results do not depend on which rows
were sampled.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from labscreen.operators.columns import create_literal_df
from labscreen.operators.sizes import fits_broadcast, sources_fit_broadcast
from labscreen.sources.scratch import cached, materialize

# A hot key is split into slices of about a quarter of an average shuffle partition. This session
# setting controls the minimum number of rows per slice.
MIN_SLICE_ROWS_SETTING = "spark.labscreen.minSliceRows"
_MIN_SLICE_ROWS = 50_000
_SLICES_PER_PARTITION = 4

# The sample is sized to include about this many rows from each slice.
SAMPLED_ROWS_PER_SLICE = 8

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 1 << 19


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    bounded_by: DataFrame | None = None,
    max_bytes: int | None = None,
    costly_rows: bool = False,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key: 'inner', 'left', 'semi' or 'anti'.

    A small enough lookup is broadcast to avoid a shuffle. For a derived lookup whose size the
    planner cannot estimate, pass a table that is an upper bound on its size as ``bounded_by``.

    Larger lookups use a shuffle join. Hot keys are salted to spread their rows over several tasks,
    and only the lookup rows for those keys are replicated. Detecting hot keys takes an extra pass
    over ``df``, so set ``costly_rows`` to materialize it first if it is expensive to recompute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup if bounded_by is None else bounded_by, max_bytes):
        return df.join(broadcast(lookup), keys, how)
    if df.isStreaming or sources_fit_broadcast(df):
        return df.join(lookup, keys, how)
    if costly_rows:
        df = materialize(df)
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup, keys, how)
    salts = explode(sequence(lit(0), _n_slices() - 1))
    salted_lookup = (
        lookup.join(hot_keys, keys, "left").withColumn("_salt", salts).drop("_slices")
    )
    return (
        _salt_hot_keys(df, hot_keys, keys)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def sparse_left_join(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Run a left ``lookup_join`` optimized for wide rows that mostly have no match.

    A single-hash Bloom filter of the lookup keys is broadcast, and only rows that pass it are
    shuffled. False positives send more rows to the join but do not affect the result. Both sides
    are read twice, and their join keys must have the same type.
    """
    if fits_broadcast(lookup):
        return lookup_join(df, lookup, key, "left")
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, lit(64)).cast("int")
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    with_filter_bits = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    joined = lookup_join(
        with_filter_bits.filter(may_match).drop(*bloom_filter.columns),
        lookup,
        key,
        "left",
    )
    unmatched = with_filter_bits.filter(~may_match).drop(*bloom_filter.columns)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def with_salt(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``_salt`` column that splits the rows of each hot key and is 0 for other keys."""
    hot_keys = _find_hot_keys(df, list(keys))
    return (
        df.withColumn("_salt", lit(0))
        if hot_keys is None
        else _salt_hot_keys(df, hot_keys, list(keys))
    )


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a key is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))


def draw(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    """Collect a random sample of a few rows per shuffle partition, regardless of input size.

    Small inputs have no keys worth splitting, so they yield an empty sample without being scanned.
    """
    if sources_fit_broadcast(df):
        return []
    conf = df.sparkSession.conf
    n_slices = int(conf.get("spark.sql.shuffle.partitions")) * _SLICES_PER_PARTITION
    min_slice_rows = get_min_slice_rows(df.sparkSession)
    target_size = n_slices * SAMPLED_ROWS_PER_SLICE
    max_fraction = min(1.0, SAMPLED_ROWS_PER_SLICE / min_slice_rows)
    with cached(df.select(*columns).sample(max_fraction, seed=1)) as initial_sample:
        downsampled = initial_sample.sample(
            target_size / max(initial_sample.count(), target_size), seed=2
        )
        arrow_table = downsampled.limit(2 * target_size).toArrow()
    return [tuple(map(_to_hashable, row.values())) for row in arrow_table.to_pylist()]


def _to_hashable(value: object) -> object:
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(value) if isinstance(value, list) else value


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return the hot keys and their slice counts, or None if no key needs splitting.

    There are at most four per shuffle partition, so the result is marked for broadcast.
    """
    key_counts = Counter(draw(df, keys))
    hot_keys = [
        (*key, n // SAMPLED_ROWS_PER_SLICE)
        for key, n in key_counts.items()
        if n >= 2 * SAMPLED_ROWS_PER_SLICE
    ]
    if not hot_keys:
        return None
    schema = StructType([df.schema[key] for key in keys]).add("_slices", "integer")
    return broadcast(create_literal_df(df.sparkSession, hot_keys, schema))


def _salt_hot_keys(df: DataFrame, hot_keys: DataFrame, keys: list[str]) -> DataFrame:
    # Unlike a random salt, the partition id is stable across task retries.
    # Null keys never match, so their rows can go to any partition.
    partition_id = spark_partition_id()
    has_null = reduce(or_, map(isnull, keys))
    salt = when(has_null, partition_id).otherwise(partition_id % _n_slices())
    return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_slices")


def _n_slices() -> Column:
    return coalesce("_slices", lit(1))
