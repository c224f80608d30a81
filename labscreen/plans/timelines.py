"""Time-series analysis of results and reference ranges."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labscreen.operators import norms, timelines
from labscreen.plans.context import Inputs


def decode_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return verdicts using the reference range in effect at sample time, with its revision ID."""
    data = Inputs(spark, data_dir)
    return norms.decode_as_of(data.decoded, data.revisions).select(
        "row_id",
        "pat_code",
        "an_code",
        "val",
        "revision_id",
        "min_value",
        "max_value",
        "verdict",
    )


def norm_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how existing verdicts would change under each test's latest reference range."""
    data = Inputs(spark, data_dir)
    return norms.compute_norm_change_impact(data.decoded, data.revisions)


def flagged_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag patients with multiple abnormal tests within 30 days, which may indicate one illness."""
    return timelines.flag_patients_in_window(Inputs(spark, data_dir).abnormal)


def result_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change and elapsed time between consecutive measurements per patient and test."""
    return timelines.compute_result_deltas(Inputs(spark, data_dir).decoded)


def abnormal_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs of the same abnormal verdict per patient and test, with end times."""
    return timelines.find_abnormal_episodes(Inputs(spark, data_dir).decoded)


def missed_retests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abnormal results whose 30-day retest deadline was missed as of the latest delivery."""
    data = Inputs(spark, data_dir)
    [max_received_at] = data.raw.agg(F.max("received_at")).first()
    return timelines.find_missed_retests(
        data.decoded, known_until=max_received_at or datetime.min
    )
