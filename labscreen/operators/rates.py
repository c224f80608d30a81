"""Abnormal result rates by test, week and laboratory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    grouping,
    isnotnull,
    lit,
    rank,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from labscreen.functions.times import period_start
from labscreen.functions.verdicts import has_result, verdict_counts
from labscreen.operators.columns import create_literal_df
from labscreen.operators.groups import n_rows
from labscreen.session import get_small_partition_conf, temporary_settings
from labscreen.sources.scratch import materialize
from labscreen.vocabulary import POSITIVE_FLAG


def compute_abnormal_rates(decoded: DataFrame) -> DataFrame:
    """Compute verdict counts and the abnormal rate at each ``grain``: 'test', 'panel' and 'all'."""
    spark = decoded.sparkSession
    rollup_level = grouping("panel") + grouping("an_code")
    n_patients = array(*map(count, ("pat_code", "once_per_panel", "once_overall")))
    rollup_counts = (
        _count_by_patient_and_test(decoded.filter(has_result()))
        .rollup("panel", "an_code")
        .agg(
            get(lit(["test", "panel", "all"]), rollup_level).alias("grain"),
            get(n_patients, rollup_level).alias("n_patients"),
            *(
                F.sum(name).alias(name)
                for name in ("n_results", "n_high", "n_low", "n_positive")
            ),
        )
    )
    with temporary_settings(spark, get_small_partition_conf(spark)):
        rollup_counts = materialize(rollup_counts)
    # A rollup over empty input has no grand total row, so union in a placeholder.
    empty_total = create_literal_df(spark, [("all",)], "grain string")
    count_columns = ["n_results", "n_patients", "n_high", "n_low", "n_positive"]
    totals = (
        rollup_counts.unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "panel", "an_code")
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )
    n_abnormal = col("n_high") + col("n_low") + col("n_positive")
    return totals.withColumn("abnormal_rate", try_divide(n_abnormal, "n_results"))


def _count_by_patient_and_test(decoded: DataFrame) -> DataFrame:
    """Count verdicts per patient and test, adding marker columns for distinct patient counts.

    ``once_per_panel`` and ``once_overall`` hold the patient code on one row per panel and one row
    overall. Counting them avoids a separate distinct aggregation for each grain. Even a shared
    patient code contributes only one row per test to the window.
    """
    counts = decoded.groupBy("pat_code", "panel", "an_code").agg(
        n_rows("n_results"), *verdict_counts()
    )
    patient_window = Window.partitionBy("pat_code").orderBy("panel")
    row_number = F.row_number().over(patient_window)
    patient_code = col("pat_code")
    return counts.withColumns(
        {
            "once_per_panel": when(
                row_number == rank().over(patient_window), patient_code
            ),
            "once_overall": when(row_number == 1, patient_code),
        }
    )


def compute_weekly_positivity(decoded: DataFrame) -> DataFrame:
    """Compute weekly and rolling four-week positivity rates for each qualitative test."""
    qualitative = decoded.filter(
        col("is_qualitative") & isnotnull("simpl") & isnotnull("taken_at")
    )
    weekly_counts = qualitative.groupBy(
        "an_code", period_start("taken_at", "week").alias("week_start")
    ).agg(
        n_rows("n_tested"), count_if(col("simpl") == POSITIVE_FLAG).alias("n_positive")
    )
    rolling_window = (
        Window.partitionBy("an_code")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    return weekly_counts.withColumns(
        {
            "positivity": col("n_positive") / col("n_tested"),
            "positivity_4w": F.sum("n_positive").over(rolling_window)
            / F.sum("n_tested").over(rolling_window),
        }
    )


def compute_lab_drift(decoded: DataFrame) -> DataFrame:
    """Compute observed and expected counts of high and low verdicts per laboratory and month.

    Expected counts apply each test's overall verdict rate to the laboratory's test mix. The rates
    are derived from the counts per laboratory, month and test, so the input is scanned once.
    """
    measurements = decoded.filter(~col("is_qualitative")).dropna(
        subset=["val", "lab_code", "taken_at"]
    )
    month = period_start("taken_at", "month").alias("month_start")
    monthly_counts = measurements.groupBy("lab_code", month, "an_code").agg(
        n_rows("n_results"), *verdict_counts()
    )
    test_window = Window.partitionBy("an_code")
    weight = col("n_results") / F.sum("n_results").over(test_window)
    expected = {
        "expected_high": weight * F.sum("n_high").over(test_window),
        "expected_low": weight * F.sum("n_low").over(test_window),
    }
    sums = [
        F.sum(name).alias(name) for name in ("n_results", "n_high", "n_low", *expected)
    ]
    return (
        monthly_counts.withColumns(expected)
        .groupBy("lab_code", "month_start")
        .agg(*sums)
    )
