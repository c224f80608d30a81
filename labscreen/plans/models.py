"""Queries that fit a model to the results and apply it."""

from pyspark.sql import DataFrame, SparkSession

from labscreen.models import healthy_ranges, plausibility, profiles, retest_risk
from labscreen.plans.context import Inputs


def predict_abnormal_retest(
    spark: SparkSession, data_dir: str, train_before: str = "2025-10-01"
) -> DataFrame:
    """Return each recent retest's predicted risk of being abnormal and its actual outcome.

    The model is trained only on retests before ``train_before``, so the output also serves as a
    holdout set for evaluation.
    """
    return retest_risk.predict_abnormal_retests(
        Inputs(spark, data_dir).decoded, train_before
    )


def cluster_patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster flagged patients by their abnormal panels into at most eight follow-up groups."""
    inputs = Inputs(spark, data_dir)
    return profiles.cluster_profiles(inputs.abnormal, inputs.catalog)


def learn_healthy_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric test's range from its healthy majority and compare with the catalog."""
    inputs = Inputs(spark, data_dir)
    return healthy_ranges.fit_healthy_ranges(inputs.decoded, inputs.catalog)


def score_implausible_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score measurements against their history and panel to detect unit errors and sample swaps."""
    return plausibility.score_plausibility(Inputs(spark, data_dir).decoded)
