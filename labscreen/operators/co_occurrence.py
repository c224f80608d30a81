"""Co-occurrence of abnormal tests within patients: pairwise lift and frequent itemsets."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    try_divide,
    when,
)

from labscreen.operators.pair_sums import compute_pair_sums
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize, materialize_with_count


def compute_pair_lifts(abnormal_df: DataFrame) -> DataFrame:
    """Compute the joint and per-test patient counts and the lift of each co-occurring test pair."""
    baskets_df, n_patients = _build_baskets(abnormal_df)
    code_a = col("an_code_a")
    code_b = col("an_code_b")
    n_both = col("n_both")
    marginal_count = F.max(when(code_a == code_b, n_both))
    pairs_df = (
        compute_pair_sums(baskets_df)
        .select(code_a, code_b, n_both)
        .withColumn("n_a", marginal_count.over(Window.partitionBy(code_a)))
        .withColumn("n_b", marginal_count.over(Window.partitionBy(code_b)))
    )
    lift = n_both * float(n_patients) / (col("n_a").cast("double") * col("n_b"))
    return pairs_df.filter(code_a < code_b).withColumn("lift", lift)


def find_frequent_test_sets(
    abnormal_df: DataFrame,
    min_size: int = 3,
    max_size: int = 5,
    min_patients: int = 5,
    support_denominator: int = 500,
) -> DataFrame:
    """Find sets of tests that are frequently abnormal in the same patient.

    A frequent set occurs in at least ``min_patients`` and ``1 / support_denominator`` of patients.

    Itemsets grow by one test at a time, in code order. Each patient keeps only frequent prefixes
    and their frequent extensions, so the cost scales with the output size, even for a pooled card
    (a shared patient code) on which every test is abnormal. Spark's FP-growth has no itemset size
    limit, and five such cards would make it enumerate every subset of the catalog.
    """
    if not 2 <= min_size <= max_size:
        raise ValueError("Sets need 2 <= min_size <= max_size")
    baskets_df, n_patients = _build_baskets(abnormal_df)
    is_frequent = col("n_patients") >= max(
        min_patients, math.ceil(n_patients / support_denominator)
    )
    pairs_df = compute_pair_sums(baskets_df).filter(col("an_code_a") < col("an_code_b"))
    counts_df = pairs_df.selectExpr(
        "array(an_code_a) AS stem", "an_code_b AS last", "n_both n_patients"
    )
    prefixes_df = _extend_prefixes(
        baskets_df.selectExpr("CAST(array() AS array<string>) AS stem", "tests")
    )

    frequent_by_size = {2: materialize(counts_df.filter(is_frequent))}
    for size in range(3, max_size + 1):
        prefixes_df = materialize(
            _extend_prefixes(_prune_infrequent(prefixes_df, frequent_by_size[size - 1]))
        )
        candidates_df = prefixes_df.select("stem", explode("tests").alias("last"))
        counts_df = candidates_df.groupBy("stem", "last").agg(
            count("*").alias("n_patients")
        )
        frequent_by_size[size] = materialize(counts_df.filter(is_frequent))

    frequent_df = reduce(
        DataFrame.unionByName,
        (frequent_by_size[n] for n in range(min_size, max_size + 1)),
    )
    codes = array_append("stem", col("last"))
    return frequent_df.select(
        codes.alias("an_codes"),
        F.size(codes).alias("set_size"),
        "n_patients",
        try_divide("n_patients", lit(n_patients)).alias("share"),
    )


def _build_baskets(abnormal_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each patient's sorted abnormal ``tests`` (bounded by catalog size) and the row count."""
    tests = sort_array(collect_set("an_code")).alias("tests")
    return materialize_with_count(
        abnormal_df.groupBy("pat_code").agg(tests).select("tests")
    )


def _extend_prefixes(prefixes_df: DataFrame) -> DataFrame:
    """Emit a row per test but the last, appending it to ``stem`` and keeping the later ``tests``."""
    exploded_df = prefixes_df.select(
        "stem", "tests", posexplode("tests").alias("place", "test")
    )
    extended_df = exploded_df.select(
        array_append("stem", col("test")).alias("stem"),
        F.slice("tests", col("place") + 2, F.size("tests")).alias("tests"),
    )
    return extended_df.filter(F.size("tests") > 0)


def _prune_infrequent(prefixes_df: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Filter each row's ``tests`` to those that form a frequent itemset with its ``stem``."""
    extensions_df = frequent_df.groupBy("stem").agg(
        collect_list("last").alias("extensions")
    )
    joined_df = lookup_join(prefixes_df, extensions_df, "stem", bounded_by=frequent_df)
    return joined_df.select(
        "stem", array_intersect("tests", "extensions").alias("tests")
    )
