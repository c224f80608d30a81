"""Exact and approximate statistics for tests and laboratories."""

from pyspark.sql import DataFrame, SparkSession

from labscreen.operators import co_occurrence, distributions, rates, sketches
from labscreen.plans.context import Inputs


def abnormal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate of high, low or positive results per test, per panel and overall."""
    return rates.compute_abnormal_rates(Inputs(spark, data_dir).decoded)


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly and rolling four-week positivity rates for each qualitative test."""
    return rates.compute_weekly_positivity(Inputs(spark, data_dir).decoded)


def lab_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed and expected verdict counts per laboratory and month.

    A gap between the two may indicate miscalibration.
    """
    return rates.compute_lab_drift(Inputs(spark, data_dir).decoded)


def value_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric test's values for comparison with its reference range.

    Includes the minimum, maximum, mean, standard deviation and exact quartiles.
    """
    return distributions.compute_value_statistics(Inputs(spark, data_dir).decoded)


def trimmed_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's reference interval from its values after trimming outliers."""
    return distributions.compute_trimmed_reference_intervals(
        Inputs(spark, data_dir).decoded
    )


def abnormal_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the patient count and lift for each pair of co-occurring abnormal tests."""
    return co_occurrence.compute_pair_lifts(Inputs(spark, data_dir).abnormal)


def frequent_abnormal_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of three to five abnormal tests, with their patient counts."""
    return co_occurrence.find_frequent_test_sets(Inputs(spark, data_dir).abnormal)


def approx_patient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tested and abnormal patient counts per test from sketches, monthly and overall."""
    monthly_sketches = sketches.build_patient_sketches(Inputs(spark, data_dir).decoded)
    return sketches.approx_patient_counts(monthly_sketches)


def approx_reference_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the central 95% interval of each test's values, alongside the catalog bounds."""
    return sketches.approx_reference_intervals(Inputs(spark, data_dir).decoded)


def approx_heavy_patient_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter patient codes (too many results for one person) in a single pass."""
    return sketches.find_frequent_patient_codes(Inputs(spark, data_dir).staged)
