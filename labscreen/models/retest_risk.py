"""Predict the probability of an abnormal retest, to prioritize patient recalls.

The model is a logistic regression on features known before the sample was taken: the patient's
earlier results for the test, and the test's abnormal retest rate.
"""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from labscreen.functions.numbers import clamp, is_finite, without_nan
from labscreen.functions.times import epoch_micros, duration_micros, timestamp_literal
from labscreen.functions.verdicts import is_abnormal
from labscreen.operators.groups import n_rows
from labscreen.operators.history import running_max, total, with_running_aggregates
from labscreen.operators.screening import join_test_catalog
from labscreen.operators.timelines import SERIES_KEY, filter_dated_results
from labscreen.sources.scratch import materialize, materialize_with_count


def predict_abnormal_retests(decoded_df: DataFrame, train_before: str) -> DataFrame:
    """Train on retests taken before ``train_before``, and predict the ``risk`` of the rest.

    A retest is a dated result with a strictly earlier one for the same patient and test. Its own
    value is used only for the ``is_abnormal`` label. Without training data, every risk is 0.5.
    """
    retests_df = materialize(_get_retests_with_history(decoded_df))
    is_training = col("taken_at") < timestamp_literal(train_before)
    test_counts_df, n_tests = materialize_with_count(
        retests_df.filter(is_training)
        .groupBy("an_code")
        .agg(n_rows("test_results"), count_if("is_abnormal").alias("test_abnormal"))
    )
    examples_df = join_test_catalog(retests_df, test_counts_df, "left")
    risk = _fit_risk_model(examples_df.filter(is_training)) if n_tests else lit(0.5)
    return examples_df.filter(~is_training).select(
        "row_id",
        *SERIES_KEY,
        col("previous.is_abnormal").alias("previous_abnormal"),
        "is_abnormal",
        risk.alias("risk"),
    )


def _fit_risk_model(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so scoring runs in generated code."""
    features = _feature_columns()
    labelled_df = training_df.select(
        array_to_vector(array(*features)).alias("features"),
        col("is_abnormal").cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="binomial", maxIter=30, regParam=1e-3, tol=1e-4
    ).fit(labelled_df)
    terms = (
        float(weight) * x
        for weight, x in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def _get_retests_with_history(decoded_df: DataFrame) -> DataFrame:
    """Return each retest with running aggregates of the strictly earlier results in its series."""
    results_df = filter_dated_results(decoded_df).select(
        "row_id",
        *SERIES_KEY,
        "taken_at",
        epoch_micros("taken_at").alias("instant"),
        coalesce("is_qualitative", lit(False)).alias("is_qualitative"),
        is_abnormal().alias("is_abnormal"),
        _normalized_margin().alias("margin"),
    )
    running_aggs = {
        "own_results": total(lit(1)),
        "own_abnormal": total(col("is_abnormal").cast("int")),
        "own_margins": total(col("margin")),
        "previous": running_max(struct("instant", "row_id", "is_abnormal", "margin")),
    }
    history_df = with_running_aggregates(
        results_df, SERIES_KEY, ["instant"], running_aggs, ties=True
    )
    return history_df.filter(isnotnull("previous"))


def _normalized_margin() -> Column:
    """Return the distance past the nearer bound in range widths, within [-1, 1]; 0 if unknown."""
    ref_min, ref_max = (
        when(is_finite(name), col(name)) for name in ("min_value", "max_value")
    )
    range_width = F.abs(coalesce(ref_max - ref_min, ref_max, ref_min))
    margin = greatest(col("val") - ref_max, ref_min - col("val"))
    return clamp(zeroifnull(without_nan(try_divide(margin, range_width))), -1.0, 1.0)


def _feature_columns() -> list[Column]:
    test_rate = (zeroifnull("test_abnormal") + 0.5) / (zeroifnull("test_results") + 5)
    was_abnormal = col("previous.is_abnormal").cast("double")
    is_qualitative = col("is_qualitative").cast("double")
    previous_margin = col("previous.margin")
    log_days_elapsed = log1p(
        (col("instant") - col("previous.instant")) / duration_micros(timedelta(days=1))
    )
    return [
        _log_odds(test_rate),
        # A short history is noisy, so shrink the patient's abnormal rate toward the test's.
        _log_odds((col("own_abnormal") + test_rate) / (col("own_results") + 1)),
        was_abnormal,
        previous_margin,
        F.abs(previous_margin),
        col("own_margins") / col("own_results"),
        log_days_elapsed,
        log_days_elapsed * was_abnormal,
        is_qualitative,
        is_qualitative * was_abnormal,
    ]


def _log_odds(probability: Column) -> Column:
    return log(probability / (1 - probability))
