"""Approximate aggregations using fixed-size sketches, which avoid shuffling patients or values."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from labscreen.functions.times import month_label, period_start
from labscreen.functions.verdicts import is_abnormal
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import filter_measurements

_MERGE_GROUPS = 256


def build_patient_sketches(decoded: DataFrame, precision: int = 14) -> DataFrame:
    """Build HyperLogLog sketches of tested and abnormal patients per test and month.

    The standard error is about 0.8% at the default precision. Sketches of separate loads can be
    stored and passed to ``approx_patient_counts`` together.
    """
    patient_code = col("pat_code")
    return decoded.groupBy(
        "an_code", period_start("taken_at", "month").alias("month")
    ).agg(
        n_rows(),
        hll_sketch_agg(patient_code, precision).alias("tested"),
        hll_sketch_agg(when(is_abnormal(), patient_code), precision).alias("abnormal"),
    )


def approx_patient_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patient counts per test, for each month and overall (period 'all')."""
    periods = explode(array(month_label("month"), lit("all")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"patients_{name}")
        for name in ("tested", "abnormal")
    ]
    by_period = sketches.withColumn("period", periods).groupBy("an_code", "period")
    return by_period.agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_reference_intervals(decoded: DataFrame, accuracy: int = 4000) -> DataFrame:
    """Estimate each test's median and central 95% interval, with rank error 1 / ``accuracy``."""
    probabilities = {"p025": 0.025, "p500": 0.5, "p975": 0.975}
    quantiles = percentile_approx("val", list(probabilities.values()), accuracy)
    return (
        filter_measurements(decoded)
        .groupBy("an_code")
        .agg(
            n_rows("n_values"),
            first("min_value").alias("min_value"),
            first("max_value").alias("max_value"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def find_frequent_patient_codes(
    staged: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find patient codes with roughly ``min_share`` of the rows or more, such as shared codes.

    Builds a frequent-items sketch in one pass, with an error of at most a quarter of that share.
    Partial sketches are merged in two stages so that no single task has to merge them all.
    """
    # The sketch's error is less than 4 / sketch_size of the total row count.
    sketch_size = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = staged.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(pat_code, {sketch_size}) AS sketch"), n_rows()
    )
    # A global aggregation would also run on empty partitions, where merging sketches fails.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        F.sum("n_rows").alias("total_rows"),
    )
    frequent_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    estimates = merged.select(
        frequent_items.alias("pat_code", "est_rows"), "total_rows"
    )
    return estimates.filter(col("est_rows") >= min_share * col("total_rows"))
