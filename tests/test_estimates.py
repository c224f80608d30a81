"""Tests that estimates stay within their error bounds and that binning preserves exact statistics."""

import bisect
import random
import statistics
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, rand, randn, sqrt

from labscreen.operators import distributions, sketches
from labscreen.plans import statistics as plans
from labscreen.plans import statistics_sql
from labscreen.sources.scratch import materialize
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import MANY_PARTITIONS_CONF, create_isolated_session


def test_approx_patient_counts_are_within_tolerance(data):
    exact_rows = data.sql(statistics_sql.EXACT_PATIENT_COUNTS)
    approx_rows = rows_of(data.run(plans.approx_patient_counts))
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:3] == exact_row[:3]
        for estimate, count in zip(approx_row[3:], exact_row[3:], strict=True):
            assert estimate == pytest.approx(count, rel=0.05, abs=5 if count else 0)


def test_approx_reference_intervals_are_within_rank_tolerance(data):
    values_by_test = dict(data.sql(statistics_sql.SORTED_VALUES))
    approx_rows = rows_of(data.run(plans.approx_reference_intervals))
    assert {row[0]: row[1] for row in approx_rows} == {
        test: len(values) for test, values in values_by_test.items()
    }
    for test, n, _, _, *quantiles in approx_rows:
        for probability, quantile in zip((0.025, 0.5, 0.975), quantiles, strict=True):
            min_rank = bisect.bisect_left(values_by_test[test], quantile) + 1
            max_rank = bisect.bisect_right(values_by_test[test], quantile)
            tolerance = 0.002 * n + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n <= max_rank + tolerance
            )


def assert_heavy_hitters(approx_rows, exact_counts):
    n_rows = sum(exact_counts.values())
    estimates = {
        code: estimate for code, estimate, total in approx_rows if total == n_rows
    }
    assert len(estimates) == len(approx_rows)
    assert all(
        code in estimates
        for code, count in exact_counts.items()
        if count >= 0.002 * n_rows
    )
    for code, estimate in estimates.items():
        assert (
            exact_counts[code] >= 0.001 * n_rows >= abs(estimate - exact_counts[code])
        )


def test_finds_heavy_hitters(data):
    exact_counts = dict(data.sql(statistics_sql.ROWS_PER_PATIENT))
    assert_heavy_hitters(
        rows_of(data.run(plans.approx_heavy_patient_codes)), exact_counts
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    spark = create_isolated_session(spark, MANY_PARTITIONS_CONF)
    code_expr = "if(id % 490 = 0, -1, if(id % 1010 = 1, -2, if(id < 900, -3, id)))"
    staged_df = spark.range(0, 400_000, 1, 5).selectExpr(f"{code_expr} AS pat_code")
    exact_counts = dict(rows_of(staged_df.groupBy("pat_code").count()))
    assert_heavy_hitters(
        rows_of(sketches.find_frequent_patient_codes(staged_df)), exact_counts
    )


def make_measurements_df(spark, **values_by_test):
    test_codes = [test for test, values in values_by_test.items() for _ in values]
    table = pa.table(
        {
            "an_code": test_codes,
            "val": np.concatenate([*values_by_test.values()], dtype=float),
        }
    )
    return spark.createDataFrame(table).withColumn("is_qualitative", lit(False))


def sigma_clip(values, mean_fn=statistics.mean, std_dev_fn=statistics.stdev):
    retained, n_iterations = values, 0
    while True:
        mean, std_dev = float(mean_fn(retained)), float(std_dev_fn(retained))
        inliers = [value for value in retained if abs(value - mean) <= 3 * std_dev]
        if len(inliers) == len(retained):
            bounds = mean - 1.96 * std_dev, mean + 1.96 * std_dev
            return len(values), len(retained), n_iterations, mean, std_dev, *bounds
        retained, n_iterations = inliers, n_iterations + 1


def test_trimming_is_exact_when_thresholds_fall_inside_bins_or_squares_overflow(spark):
    rng = random.Random(5)
    values_by_test = {
        "narrow": [
            1000 + rng.gauss(0, 0.01) / rng.uniform(0.02, 1) for _ in range(400)
        ],
        "signed": [rng.gauss(0, 1) ** 3 for _ in range(20_000)],
        "huge": [*map(float, range(40)), 1e200],
        "extreme": [*map(float, range(40)), -1.7e308, 1e160, 5e-324],
        "zeros": [0.0] * 30,
    }
    expected = {test: sigma_clip(values) for test, values in values_by_test.items()}
    assert expected["narrow"][2] > 1 and expected["huge"][:3] == (41, 40, 1)
    actual_df = distributions.compute_trimmed_reference_intervals(
        make_measurements_df(spark, **values_by_test)
    )
    assert_rows(actual_df, [(test, *stats) for test, stats in expected.items()])


def test_trims_million_five_digit_values_in_at_most_three_scans(spark):
    value_col = F.round(300 + 20 * randn(1) / sqrt(rand(2)), 2).alias("val")
    df = materialize(spark.range(10**6).select(value_col))
    expected = sigma_clip(
        df.toArrow()["val"].to_pylist(), np.mean, lambda v: np.std(v, ddof=1)
    )
    decoded_df = df.withColumns({"an_code": lit("HGB"), "is_qualitative": lit(False)})
    with mock.patch.object(
        distributions, "_binned", wraps=distributions._binned
    ) as scan_spy:
        assert_rows(
            distributions.compute_trimmed_reference_intervals(decoded_df),
            [("HGB", *expected)],
        )
    assert scan_spy.call_count <= 3 < expected[2]


def test_statistics_of_very_large_values_match_exact_arithmetic(spark):
    values_by_test = {
        "a": [1.0, 1e308, 1.5e308],
        "b": [1.0, 2.0, 1e200],
        "c": [-1.2e308, 1.1e308],
    }
    actual_df = distributions.compute_value_statistics(
        make_measurements_df(spark, **values_by_test)
    )
    stat_fns = statistics.mean, statistics.stdev, statistics.median
    assert_rows(
        actual_df.select("an_code", "mean", "std_dev", "p50"),
        [
            (test, *(stat_fn(values) for stat_fn in stat_fns))
            for test, values in values_by_test.items()
        ],
    )
