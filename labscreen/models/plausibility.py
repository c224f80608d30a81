"""Detect measurements that are inconsistent with the patient's history and the rest of the panel.

The model is unsupervised and estimates three things from the results:

1. each test's location and scale, which convert a value to a z-score;
2. each test's within-patient variance, which determines how much weight the history gets;
3. the correlations between a panel's tests, which let a real change in one explain the others.

The model works on *cells*: the mean z-score of one test in one sample. A sample has at most one
cell per catalog test, regardless of duplicate rows.

Cells, series and samples each belong to a single *card* (patient code). Rows of regular cards are
therefore shuffled by card once per pass, and derived rows need no further shuffle or
materialization. Only oversized cards are reshuffled at every step, to spread them over many tasks.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    exp,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    log,
    log10,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from labscreen.functions.numbers import clamp
from labscreen.operators.groups import n_rows
from labscreen.operators.history import (
    RunningAggregate,
    running_max,
    total,
    with_running_aggregates,
    with_running_aggregates_unskewed,
)
from labscreen.operators.pair_sums import compute_pair_sums
from labscreen.operators.screening import join_test_catalog, filter_measurements
from labscreen.operators.sizes import sources_fit_broadcast
from labscreen.operators.skew import lookup_join, get_min_slice_rows
from labscreen.sources.scratch import materialize, materialize_with_count

_SERIES_KEY = ("pat_code", "an_code")
_SAMPLE_KEY = ("pat_code", "panel", "taken_at")
_CELL_KEY = ("pat_code", "an_code", "taken_at")

# A z-score beyond this is more likely an error than an illness, so it is not used to predict others.
_MAX_INLIER_Z_SCORE = 7.0
# Residuals are clipped to this many standard deviations when a sample's cells are combined.
_MAX_WEIGHT = 4.0
# A swap with an ill patient's sample is the easiest to detect, so swap evidence uses a higher limit.
_MAX_SWAP_WEIGHT = 6.0
# Prior strength: with this many repeat results, a patient's variance weighs as much as the test's.
_PRIOR_RESULTS = 8
# In a small table every card has a large share, so a pooled one must also exceed this times the mean.
_POOLED_SIZE_FACTOR = 30
# Approximate row limit per task, since each task groups and sorts its cards several times.
_ROWS_PER_TASK = 400_000


def score_plausibility(
    decoded_df: DataFrame,
    threshold: float = 5.0,
    swap_threshold: float = 5.5,
    pooled_share: float = 0.001,
) -> DataFrame:
    """Return each finite measurement with ``expected_val``, ``score`` and a nullable ``suspicion``.

    The score is the distance from the expected value in standard deviations. An undated result is
    compared only with its test's overall distribution. ``swap_evidence`` is the log-likelihood
    ratio of the whole sample coming from another patient rather than this one. The suspicion is

    - 'wrong_unit' if the value is implausible for any patient and a power of ten would correct it;
    - 'swapped_sample' if the swap evidence is at least ``swap_threshold``;
    - 'outlier' for any other score of at least ``threshold``.

    A card with over ``pooled_share`` of all measurements, and far more than the average card, is
    treated as shared by many patients. Its history is ignored, so its samples never look swapped.
    """
    measurements_df, n_measurements = materialize_with_count(
        filter_measurements(decoded_df).select(
            "row_id", *_SERIES_KEY, "panel", "taken_at", "val"
        )
    )
    scales_df = materialize(_fit_robust_scales(measurements_df))
    scored_df = _with_z_scores(
        _with_expected_values(measurements_df, n_measurements, scales_df, pooled_share),
        scales_df,
    )

    expected_z = zeroifnull("expected")
    std_dev = coalesce("spread", lit(1.0))
    score = F.abs(col("z") - expected_z) / std_dev
    expected_val = _from_z_score(expected_z)
    unit_factor = F.pow(10.0, F.round(log10(F.abs(try_divide(expected_val, "val")))))
    plausible_if_rescaled = (
        F.abs(_to_z_score(col("val") * unit_factor) - expected_z) / std_dev < threshold
    )
    suspicion = (
        when(~_is_inlier() & (score >= threshold) & plausible_if_rescaled, "wrong_unit")
        .when(col("swap_evidence") >= swap_threshold, "swapped_sample")
        .when(score >= threshold, "outlier")
    )
    return scored_df.select(
        "row_id",
        *_SERIES_KEY,
        "val",
        expected_val.alias("expected_val"),
        score.alias("score"),
        zeroifnull("swap_evidence").alias("swap_evidence"),
        suspicion.alias("suspicion"),
    )


def _with_expected_values(
    measurements_df: DataFrame,
    n_measurements: int,
    scales_df: DataFrame,
    pooled_share: float,
) -> DataFrame:
    """Add each cell's ``expected``, ``spread`` and ``swap_evidence`` to its rows; null if undated."""
    card_sizes_df = materialize(measurements_df.groupBy("pat_code").agg(n_rows("n")))
    running_aggs = _prior_score_aggregates(
        _find_pooled_cards(card_sizes_df, pooled_share)
    )
    regular_df, skewed_df = _split_by_card_size(
        measurements_df.filter(isnotnull("taken_at")), card_sizes_df, n_measurements
    )
    # Collect the source rows into the cells of regular cards to avoid joining back to them.
    source_rows = collect_list(struct("row_id", "val")).alias("lines")
    history_dfs = [
        with_running_aggregates_unskewed(
            _cells(regular_df, scales_df, source_rows),
            _SERIES_KEY,
            ["taken_at"],
            running_aggs,
        ),
        materialize(
            with_running_aggregates(
                _cells(skewed_df, scales_df), _SERIES_KEY, ["taken_at"], running_aggs
            )
        ),
    ]
    variances_df = materialize(
        _estimate_within_patient_variance(_union_all(*history_dfs))
    )
    prediction_dfs = [
        _predict_from_history(history_df, variances_df) for history_df in history_dfs
    ]
    loadings_df = materialize(
        _estimate_factor_loadings(
            _union_all(*map(_group_residuals_by_sample, prediction_dfs)), scales_df
        )
    )
    regular_cells_df, skewed_cells_df = (
        _adjust_expectations_by_panel(df, loadings_df) for df in prediction_dfs
    )
    output_cols = [*_CELL_KEY, "expected", "spread", "swap_evidence"]
    return _union_all(
        regular_cells_df.select(*output_cols, inline("lines")),
        lookup_join(
            skewed_df,
            skewed_cells_df.select(*output_cols),
            _CELL_KEY,
            "left",
            bounded_by=measurements_df,
        ),
        measurements_df.filter(isnull("taken_at")),
    )


def _split_by_card_size(
    df: DataFrame, card_sizes_df: DataFrame, approx_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into regular cards, repartitioned by card, and large cards (skewed keys).

    A small table is cheap to reshuffle and materialize, so all its cards are treated as large.
    """
    if sources_fit_broadcast(df):
        return df.limit(0), df
    spark = df.sparkSession
    skewed_keys_df = materialize(
        card_sizes_df.filter(col("n") > get_min_slice_rows(spark)).select("pat_code")
    )
    flagged_df = lookup_join(
        df, skewed_keys_df.withColumn("listed", lit(True)), "pat_code", "left"
    )
    # Treat null patient codes as skewed: there may be any number of them, and they match no cell.
    is_skewed = isnotnull("listed") | isnull("pat_code")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(approx_count / _ROWS_PER_TASK)
    )
    n_partitions = max(
        1,
        min(
            n_partitions, approx_count // min(get_min_slice_rows(spark), _ROWS_PER_TASK)
        ),
    )
    regular_df = (
        flagged_df.filter(~is_skewed)
        .drop("listed")
        .repartition(n_partitions, "pat_code")
    )
    return regular_df, flagged_df.filter(is_skewed).drop("listed")


def _union_all(df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    for other_df in other_dfs:
        df = df.unionByName(other_df, allowMissingColumns=True)
    return df


def _with_z_scores(df: DataFrame, scales_df: DataFrame) -> DataFrame:
    return join_test_catalog(df, scales_df.drop("panel")).withColumn(
        "z", _to_z_score(col("val"))
    )


def _is_inlier() -> Column:
    return F.abs("z") <= _MAX_INLIER_Z_SCORE


def _cells(dated_df: DataFrame, scales_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    mean_z = avg(when(_is_inlier(), col("z"))).alias("z")
    return (
        _with_z_scores(dated_df, scales_df)
        .groupBy(*_SAMPLE_KEY, "an_code")
        .agg(mean_z, *extra_aggs)
    )


def _fit_robust_scales(measurements_df: DataFrame) -> DataFrame:
    """Estimate each test's robust ``centre`` and ``unit``, in log space if its values are positive."""
    quantiles = percentile_approx("val", [0.02, 0.16, 0.5, 0.84], 2000)
    quantiles_df = measurements_df.groupBy("an_code", "panel").agg(
        quantiles.alias("quantiles")
    )
    p02, p16, median, p84 = (col("quantiles")[i] for i in range(4))
    robust_std = greatest((_to_model_scale(p84) - _to_model_scale(p16)) / 2, lit(1e-3))
    return quantiles_df.withColumn("in_logs", p02 > 0).select(
        "an_code",
        "panel",
        "in_logs",
        _to_model_scale(median).alias("centre"),
        robust_std.alias("unit"),
    )


def _to_model_scale(value: Column) -> Column:
    return when(col("in_logs"), log(greatest(value, lit(1e-300)))).otherwise(value)


def _to_z_score(value: Column) -> Column:
    return clamp(
        (_to_model_scale(value) - col("centre")) / col("unit"), -1000.0, 1000.0
    )


def _from_z_score(z_score: Column) -> Column:
    model_value = col("centre") + col("unit") * z_score
    return when(col("in_logs"), exp(model_value)).otherwise(model_value)


def _clamp_score(score_col: str, limit: float = _MAX_WEIGHT) -> Column:
    return when(isnotnull(score_col), clamp(col(score_col), -limit, limit))


def _find_pooled_cards(card_sizes_df: DataFrame, pooled_share: float) -> list[int]:
    """Collect the patient codes of pooled cards. There are at most ``1 / pooled_share``."""
    [size_threshold] = card_sizes_df.agg(
        greatest(pooled_share * F.sum("n"), _POOLED_SIZE_FACTOR * avg("n"))
    ).first()
    return [
        row.pat_code
        for row in card_sizes_df.filter(col("n") > size_threshold).collect()
    ]


def _prior_score_aggregates(pooled_codes: list[int]) -> dict[str, RunningAggregate]:
    """Build the running aggregates over a series' preceding cells, excluding pooled cards."""
    patient_z = when(~col("pat_code").isin(pooled_codes), col("z"))
    return {
        "n": total(isnotnull(patient_z).cast("int")),
        "sum": total(patient_z),
        "squares": total(patient_z * patient_z),
        "previous": running_max(when(isnotnull(patient_z), struct("taken_at", "z"))),
    }


def _estimate_within_patient_variance(history_df: DataFrame) -> DataFrame:
    """Estimate the within-patient fraction of each test's variance, as ``scatter``."""
    # For a normal distribution, the median of half the squared difference is 0.455 * variance.
    within_variance = (
        percentile_approx((col("z") - col("previous.z")) ** 2 / 2, 0.5, 1000) / 0.455
    )
    return history_df.groupBy("an_code").agg(
        clamp(coalesce(within_variance, lit(1.0)), 0.05, 1.0).alias("scatter")
    )


def _predict_from_history(history_df: DataFrame, variances_df: DataFrame) -> DataFrame:
    """Add the ``expected`` z-score and its standard deviation (``spread``) given earlier cells.

    This is a random-intercept model: each patient's results vary around their own baseline. The
    correlation of successive results is the between-patient fraction of the test's variance.
    """
    z = col("z")
    n = col("n")
    within_variance = col("scatter")
    between_variance = 1 - within_variance
    expected_z = (
        between_variance * col("sum") / (within_variance + n * between_variance)
    )
    baseline_variance = (
        between_variance * within_variance / (within_variance + n * between_variance)
    )
    sum_sq_deviations = col("squares") - zeroifnull(try_divide(col("sum") ** 2, n))
    dof = greatest(n - 1, lit(0))
    patient_variance = (_PRIOR_RESULTS * within_variance + sum_sq_deviations) / (
        _PRIOR_RESULTS + dof
    )
    std_dev = sqrt(baseline_variance + patient_variance)
    return join_test_catalog(history_df, variances_df).withColumns(
        {
            "expected": expected_z,
            "spread": std_dev,
            "surprise": (z - expected_z) / std_dev,
            "comparable": (n > 0) & isnotnull(z),
        }
    )


def _group_residuals_by_sample(cells: DataFrame) -> DataFrame:
    """Return one row per sample, with its ``tests`` and their clipped residuals in ``values``."""
    entry = struct("an_code", _clamp_score("surprise").alias("surprise"))
    return (
        cells.filter(isnotnull("surprise"))
        .groupBy(*_SAMPLE_KEY)
        .agg(collect_list(entry).alias("entries"))
        .selectExpr("entries.an_code AS tests", "entries.surprise AS values")
    )


def _estimate_factor_loadings(samples_df: DataFrame, scales_df: DataFrame) -> DataFrame:
    """Estimate the signed loading of each test's residuals on its panel's common factor."""
    pairs_df = compute_pair_sums(samples_df).withColumnRenamed("an_code_a", "an_code")
    by_panel = join_test_catalog(pairs_df, scales_df).groupBy("panel")
    return by_panel.applyInArrow(
        _fit_one_factor_model, "an_code string, loading double"
    )


def _fit_one_factor_model(pairs: pa.Table) -> pa.Table:
    """Fit a one-factor model to a panel's correlations by principal-axis factoring."""
    pair_codes = pairs["an_code"].to_pylist() + pairs["an_code_b"].to_pylist()
    codes, code_indices = np.unique(
        np.array(pair_codes, dtype=object), return_inverse=True
    )
    row_idx, col_idx = np.split(code_indices, 2)
    moments = np.zeros((len(codes), len(codes)))
    # Shrink the correlation toward zero for pairs that were rarely measured together.
    shrunk_moments = pairs["product"].to_numpy() / (
        pairs["n_both"].to_numpy() + 20 * (row_idx != col_idx)
    )
    moments[row_idx, col_idx] = moments[col_idx, row_idx] = shrunk_moments
    std_devs = np.sqrt(np.maximum(np.diag(moments), 1e-9))
    correlations = moments / np.outer(std_devs, std_devs)
    loadings = np.zeros(len(codes))
    for _ in range(25):
        np.fill_diagonal(correlations, loadings**2)
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        loadings = np.clip(
            eigenvectors[:, -1] * np.sqrt(max(eigenvalues[-1], 0)), -0.9, 0.9
        )
    return pa.table({"an_code": pa.array(codes, pa.string()), "loading": loadings})


def _adjust_expectations_by_panel(
    cells: DataFrame, loadings_df: DataFrame
) -> DataFrame:
    """Condition each cell's prediction on the rest of its sample, and add ``swap_evidence``."""
    loading = zeroifnull("loading")
    residual = col("surprise")
    uniqueness = 1 - loading * loading
    information = when(isnotnull(residual), loading * loading / uniqueness)

    def sum_over_sample(term: Column) -> Column:
        return zeroifnull(F.sum(term).over(Window.partitionBy(*_SAMPLE_KEY)))

    def sum_over_others(term: Column) -> Column:
        return sum_over_sample(term) - zeroifnull(term)

    def sum_over_comparable(term: Column) -> Column:
        """Sum over cells with history, since a first-time test gives no evidence of a swap."""
        return sum_over_sample(when(col("comparable"), term))

    def squared_mahalanobis(score_col: str) -> Column:
        """Return the squared Mahalanobis norm of the sample's scores under the one-factor model."""
        score = _clamp_score(score_col, _MAX_SWAP_WEIGHT)
        factor_term = sum_over_comparable(loading / uniqueness * score) ** 2 / (
            1 + sum_over_comparable(information)
        )
        return sum_over_comparable(score * score / uniqueness) - factor_term

    precision = 1 + sum_over_others(information)
    conditional_mean = (
        loading
        * sum_over_others(loading / uniqueness * _clamp_score("surprise"))
        / precision
    )
    conditional_std = sqrt(uniqueness + loading * loading / precision)
    swap_evidence = (
        squared_mahalanobis("surprise") - squared_mahalanobis("z")
    ) / 2 + sum_over_comparable(log("spread"))
    return join_test_catalog(cells, loadings_df, "left").withColumns(
        {
            "expected": col("expected") + col("spread") * conditional_mean,
            "spread": col("spread") * conditional_std,
            "swap_evidence": swap_evidence,
        }
    )
