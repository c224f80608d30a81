"""Tests for result classification and the abnormal results report."""

from math import inf, nan

import pytest

from labscreen.operators import screening
from labscreen.operators.columns import create_literal_df
from labscreen.plans.context import Inputs
from labscreen.vocabulary import HIGH, LOW, POSITIVE
from tests.support import clinic
from tests.support.compare import assert_rows
from tests.support.sessions import physical_plan


def build_report(spark, **report_options):
    lookups = clinic.catalog(spark), clinic.patients(spark)
    return screening.abnormal_report(clinic.staged(spark), *lookups, **report_options)


@pytest.mark.parametrize("session", ["spark", "cluster"])
def test_report_matches_expected_rows(request, session):
    report_df = build_report(request.getfixturevalue(session))
    assert report_df.columns == ["phone", "patient_name", "test_name", "verdict"]
    assert_rows(report_df, clinic.REPORT)


def test_distinct_tests_option_counts_repeated_test_once(spark):
    expected = [row for row in clinic.REPORT if row[1] != "Patient D"]
    assert_rows(build_report(spark, distinct_tests=True), expected)


@pytest.mark.parametrize(("min_abnormal", "n_lines"), [(1, 11), (3, 0)])
def test_min_abnormal_threshold_is_configurable(spark, min_abnormal, n_lines):
    assert build_report(spark, min_abnormal=min_abnormal).count() == n_lines


def test_flags_patients_missing_from_patient_table(spark):
    flagged_df = screening.flagged_patients(
        screening.filter_abnormal(clinic.decoded(spark))
    )
    assert_rows(flagged_df.select("pat_code"), [(1,), (2,), (4,), (7,), (99,)])


def test_verdicts(spark):
    cases = [
        (False, 1.0, 2.0, 1.0, None, None),
        (False, 1.0, 2.0, 2.0, None, None),
        (False, 1.0, 2.0, inf, None, HIGH),
        (False, 1.0, 2.0, -inf, None, LOW),
        (False, 1.0, 2.0, nan, None, None),
        (False, 1.0, 2.0, None, "Y", None),
        (False, None, 2.0, -9.0, None, None),
        (False, nan, nan, 9.0, None, None),
        (False, 7.0, 2.0, 5.0, None, HIGH),
        (True, 1.0, 2.0, 9.0, None, None),
        (True, None, None, None, "Y", POSITIVE),
        (True, None, None, None, "N", None),
        (None, 1.0, 2.0, 9.0, "Y", None),
    ]
    schema = "is_qualitative boolean, min_value double, max_value double, val double, simpl string"
    joined_df = create_literal_df(spark, [case[:-1] for case in cases], schema)
    assert_rows(screening.classify_results(joined_df), cases)


def test_catalog_is_broadcast_only_below_size_threshold(
    cluster, sample_dir, monkeypatch
):
    assert "hashpartitioning" not in physical_plan(Inputs(cluster, sample_dir).decoded)
    n_rows = Inputs(cluster, sample_dir).decoded.count()

    monkeypatch.setattr(screening, "CATALOG_BROADCAST_BYTES", 100)
    shuffled_df = Inputs(cluster, sample_dir).decoded
    assert "SortMergeJoin [an_code" in physical_plan(shuffled_df)
    assert shuffled_df.count() == n_rows


def test_report_plan_avoids_window_and_salts_hot_key(cluster, odd_dir):
    inputs = Inputs(cluster, odd_dir)
    plan = physical_plan(
        screening.abnormal_report(inputs.staged, inputs.catalog, inputs.patients)
    )
    assert "Window" not in plan and "Python" not in plan
    assert "_salt" in plan and "raw_results" not in plan
