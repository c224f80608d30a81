"""Tests for model accuracy on held-out data and recovery of known patterns in synthetic data."""

import math
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnotnull, lead, when

from labscreen.errors import NotConvergedError
from labscreen.functions.times import timestamp_literal
from labscreen.models.healthy_ranges import fit_healthy_ranges
from labscreen.models.plausibility import score_plausibility
from labscreen.models.profiles import cluster_profiles
from labscreen.models.retest_risk import predict_abnormal_retests
from labscreen.operators.columns import create_literal_df
from labscreen.operators.screening import decode_results
from labscreen.plans import models, models_sql
from labscreen.plans.context import Inputs
from labscreen.schemas import TEST_CATALOG
from labscreen.vocabulary import HIGH
from tests.support import clinic
from tests.support.compare import assert_rows, rows_of


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    n_positive = labels.sum()
    return (scores.rank()[labels].mean() - (n_positive + 1) / 2) / (
        len(labels) - n_positive
    )


def test_every_holdout_retest_has_risk_score(data):
    predictions = rows_of(data.run(models.predict_abnormal_retest))
    assert_rows([row[:-1] for row in predictions], data.sql(models_sql.LATER_RETESTS))
    assert all(0 <= risk <= 1 for *_, risk in predictions)


def test_risk_model_beats_previous_result_baseline_and_is_calibrated(spark, sample_dir):
    holdout_pdf = models.predict_abnormal_retest(spark, sample_dir).toPandas()
    baseline_auc = area_under_roc(
        holdout_pdf.previous_abnormal, holdout_pdf.is_abnormal
    )
    assert (
        area_under_roc(holdout_pdf.risk, holdout_pdf.is_abnormal) > baseline_auc + 0.05
    )
    assert holdout_pdf.risk.mean() == pytest.approx(
        holdout_pdf.is_abnormal.mean(), abs=0.03
    )


def test_risk_has_no_leakage_from_current_or_future_results(spark, odd_dir):
    def predict_risks(decoded_df):
        predictions_df = predict_abnormal_retests(decoded_df, "2025-10-01")
        return dict(rows_of(predictions_df.select("row_id", "risk")))

    decoded_df = Inputs(spark, odd_dir).decoded
    timestamps = dict(rows_of(decoded_df.select("row_id", "taken_at")))
    before = predict_risks(decoded_df)
    cutoff = sorted(timestamps[row_id] for row_id in before)[len(before) // 2]
    at_or_after_cutoff = col("taken_at") >= timestamp_literal(cutoff.isoformat())
    overrides = {
        "val": when(at_or_after_cutoff, 1e6).otherwise(col("val")),
        "verdict": when(at_or_after_cutoff, HIGH).otherwise(col("verdict")),
    }
    after = predict_risks(decoded_df.withColumns(overrides))
    affected_timestamps = {
        timestamps[row_id]
        for row_id in before
        if abs(after[row_id] - before[row_id]) > 1e-6
    }
    assert min(affected_timestamps) > cutoff


def test_risk_is_zero_when_all_training_results_are_normal(spark):
    rows = [
        clinic.line(n, "1", "HGB", "130", datetime(2025, n, 1)) for n in (1, 2, 3, 11)
    ]
    predictions_df = predict_abnormal_retests(clinic.decoded(spark, rows), "2025-10-01")
    assert_rows(predictions_df.select("row_id", "risk"), [(11, 0.0)])


def test_clusters_converge_and_match_or_beat_dominant_panel_baseline(data):
    abnormal_pdf = pd.DataFrame(
        data.sql(models_sql.PANELS_OF_FLAGGED), columns=["pat_code", "panel"]
    )
    clusters_pdf = (
        data.run(models.cluster_patient_profiles)
        .toPandas()
        .set_index("pat_code")
        .sort_index()
    )
    assert (
        clusters_pdf.n_abnormal.to_dict()
        == abnormal_pdf.pat_code.value_counts().to_dict()
    )
    if clusters_pdf.empty:
        return

    def compute_centroid_distances(labels):
        return np.linalg.norm(
            profiles - profiles.groupby(labels).transform("mean"), axis=1
        )

    profiles = pd.crosstab(abnormal_pdf.pat_code, abnormal_pdf.panel, normalize="index")
    assert clusters_pdf.cluster_no.between(0, 7).all()
    assert clusters_pdf.distance.to_numpy() == pytest.approx(
        compute_centroid_distances(clusters_pdf.cluster_no), abs=1e-9
    )
    centroids = profiles.groupby(clusters_pdf.cluster_no).mean().to_numpy()
    min_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids, axis=2
    ).min(axis=1)
    assert (clusters_pdf.distance <= min_distances + 1e-9).mean() >= 0.99
    dominant_panel = profiles.idxmax(axis=1)
    top_panels = dominant_panel.value_counts().sort_index().nlargest(7).index
    baseline_distances = compute_centroid_distances(
        dominant_panel.where(dominant_panel.isin(top_panels), "rest")
    )
    assert (clusters_pdf.distance**2).sum() <= (baseline_distances**2).sum() + 1e-9


def test_healthy_ranges_are_recovered_from_a_mixture(spark):
    rng = random.Random(1)
    transforms = {
        "HGB": lambda z: 140 + 10 * z,
        "GLU": lambda z: math.exp(z / 2),
        "CRP": lambda z: 4.0,
    }

    def sample_value(test):
        z_score = rng.gauss(0, 1) if rng.random() < 0.8 else rng.gauss(4.5, 1.5)
        return transforms[test](z_score) * (1000 if rng.random() < 0.005 else 1)

    test_codes = list(transforms) * 3000
    rows = [
        clinic.line(n, "1", test, f"{sample_value(test):.2f}")
        for n, test in enumerate(test_codes)
    ]
    ranges_df = fit_healthy_ranges(clinic.decoded(spark, rows), clinic.catalog(spark))
    ranges_by_test = {row.an_code: row for row in ranges_df.collect()}
    for test, transform in transforms.items():
        bounds = ranges_by_test[test].lower_bound, ranges_by_test[test].upper_bound
        width = transform(1.96) - transform(-1.96)
        assert bounds == pytest.approx(
            (transform(-1.96), transform(1.96)), abs=0.08 * width
        )
    assert (ranges_by_test["HGB"].norm_status, ranges_by_test["GLU"].norm_status) == (
        "confirmed",
        "doubtful",
    )
    assert (
        ranges_by_test["GLU"].scale,
        round(ranges_by_test["GLU"].healthy_share, 1),
    ) == ("log", 0.8)


def test_healthy_ranges_approximate_held_out_catalog_ranges(spark, sample_dir):
    ranges_pdf = models.learn_healthy_ranges(spark, sample_dir).toPandas()
    ranges_pdf = ranges_pdf.query("min_value < max_value and n_values >= 30")
    for error in (
        ranges_pdf.lower_bound - ranges_pdf.min_value,
        ranges_pdf.upper_bound - ranges_pdf.max_value,
    ):
        assert (
            error.abs() / (ranges_pdf.max_value - ranges_pdf.min_value)
        ).median() < 0.15
    assert (ranges_pdf.norm_status == "confirmed").mean() > 0.9


def test_healthy_ranges_cover_all_numeric_tests_with_consistent_fit_status(data):
    ranges = data.run(models.learn_healthy_ranges).collect()
    assert_rows(
        [row[:2] for row in ranges], data.sql(models_sql.VALUES_PER_NUMERIC_TEST)
    )
    for row in ranges:
        assert (
            (row.fit_status == "no_values")
            == (row.n_values == 0)
            == (row.median is None)
        )
        assert (row.fit_status == "few_values") == (0 < row.n_values < 30)
        assert not row.n_values or row.lower_bound <= row.median <= row.upper_bound


def test_models_report_non_convergence_and_exceeded_panel_limit(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    unconverged_df = fit_healthy_ranges(
        inputs.decoded, inputs.catalog, max_steps=1
    ).where("n_values > 1000")
    assert_rows(unconverged_df.select("fit_status").distinct(), [("not_converged",)])
    with pytest.raises(NotConvergedError):
        cluster_profiles(inputs.abnormal, inputs.catalog, tolerance=0, max_passes=1)
    with pytest.raises(ValueError, match="max_panels"):
        cluster_profiles(inputs.abnormal, inputs.catalog, max_panels=2)


def test_every_measurement_gets_a_score(data):
    scored_rows = rows_of(data.run(models.score_implausible_results))
    assert_rows([row[:4] for row in scored_rows], data.sql(models_sql.MEASURED_ROWS))
    assert all(
        0 <= score < math.inf and math.isfinite(swap_evidence)
        for *_, score, swap_evidence, _ in scored_rows
    )


def test_detects_samples_assigned_to_wrong_patient(spark, sample_dir):
    results_df = Inputs(spark, sample_dir).decoded.dropna(
        subset=["panel", "taken_at", "val"]
    )
    sample_keys = ["pat_code", "panel", "taken_at"]
    visits_df = results_df.groupBy("pat_code", "panel").agg(
        F.max("taken_at").alias("taken_at"),
        count_distinct("taken_at").alias("n_visits"),
    )
    selected_df = visits_df.where(
        "n_visits BETWEEN 3 AND 50 AND pmod(hash(pat_code), 5) = 0"
    )
    next_pat_code = lead("pat_code").over(
        Window.partitionBy("panel").orderBy("pat_code")
    )
    reassignments_df = selected_df.select(
        *sample_keys, next_pat_code.alias("filed_under")
    ).dropna()
    labeled_df = results_df.join(reassignments_df, sample_keys, "left").withColumn(
        "moved", isnotnull("filed_under")
    )
    overrides = {
        "pat_code": coalesce("filed_under", "pat_code"),
        "taken_at": when(col("moved"), timestamp_literal("2026-01-01")).otherwise(
            col("taken_at")
        ),
    }
    scored_df = score_plausibility(labeled_df.withColumns(overrides))
    scored_pdf = scored_df.join(
        labeled_df.select("row_id", "moved"), "row_id"
    ).toPandas()
    is_suspected = scored_pdf.suspicion == "swapped_sample"
    assert area_under_roc(scored_pdf.swap_evidence, scored_pdf.moved) > 0.75
    assert (
        is_suspected[scored_pdf.moved].mean() > 0.35
        and is_suspected[~scored_pdf.moved].mean() < 0.003
    )
    assert not is_suspected[scored_pdf.pat_code == scored_pdf.pat_code.mode()[0]].any()


def test_distinguishes_injected_errors_from_illness(spark):
    rng = random.Random(2)
    test_codes = [f"T{i}" for i in range(6)]
    baselines = [[rng.gauss(0, 1) for _ in test_codes] for _ in range(300)]
    rows, labels = [], []
    for patient, baseline in enumerate(baselines):
        for visit in range(6):
            event = (
                ("unit", "swap", "ill", *["none"] * 7)[patient % 10]
                if visit == 5
                else "none"
            )
            visit_effect = 1.5 if event == "ill" else rng.gauss(0, 0.4)
            taken_at = clinic.NEW_YEAR + timedelta(weeks=visit)
            sample_levels = baselines[patient - 1] if event == "swap" else baseline
            for test, level in zip(test_codes, sample_levels, strict=True):
                value = 50 * math.exp(0.2 * (level + visit_effect + rng.gauss(0, 0.15)))
                has_unit_error = event == "unit" and test == "T0"
                raw_value = f"{value * (100 if has_unit_error else 1):.2f}"
                rows.append(
                    clinic.line(len(rows), str(patient), test, raw_value, taken_at)
                )
                labels.append(event if has_unit_error or event != "unit" else "none")

    catalog_rows = [(test, test, False, 30.0, 80.0, "panel") for test in test_codes]
    catalog_df = create_literal_df(spark, catalog_rows, TEST_CATALOG)
    scored_df = score_plausibility(
        decode_results(clinic.staged(spark, rows), catalog_df)
    )
    predictions = (
        scored_df.toPandas().sort_values("row_id").suspicion.fillna("none").to_numpy()
    )
    confusion_matrix = pd.crosstab(np.array(labels), predictions, normalize="index")
    assert confusion_matrix.loc["unit", "wrong_unit"] > 0.9
    assert confusion_matrix.loc["swap", "swapped_sample"] > 0.6
    assert confusion_matrix.loc["ill", "none"] > 0.9
    assert confusion_matrix.loc["none", "none"] > 0.99
