"""Tests for result timelines and reference range revisions, using hand-computed edge cases."""

from datetime import datetime, timedelta

from labscreen import schemas
from labscreen.operators import follow_up, norms, timelines
from labscreen.operators.columns import create_literal_df
from labscreen.operators.screening import filter_abnormal
from labscreen.vocabulary import HIGH, LOW
from tests.support import clinic
from tests.support.compare import assert_rows

INSTANT = timedelta(microseconds=1)


def timestamp_on_day(days: float) -> datetime:
    """Return 2025-03-01 plus `days`. DST makes March 9 an hour short in the session time zone."""
    return datetime(2025, 3, 1) + timedelta(days=days)


def make_haemoglobin_df(spark, *results):
    """Build one patient's decoded HGB results from values and sample times, with row IDs from 1."""
    rows = [
        clinic.line(row_id, "1", "HGB", *result)
        for row_id, result in enumerate(results, start=1)
    ]
    return clinic.decoded(spark, rows)


def test_delta_is_flagged_when_it_exceeds_reference_range_width(spark):
    results = (
        ("100", timestamp_on_day(0)),
        ("140", timestamp_on_day(10.5)),
        ("inf", timestamp_on_day(11)),
        ("99", timestamp_on_day(12)),
        ("1", None),
    )
    assert_rows(
        timelines.compute_result_deltas(make_haemoglobin_df(spark, *results)).drop(
            "pat_code", "an_code"
        ),
        [(2, 1, 40.0, 10.5, False), (4, 2, -41.0, 1.5, True)],
    )


def test_episode_ends_on_verdict_change_but_not_on_null_value(spark):
    values = ["1", None, "2", "200", "130", "3"]
    decoded_df = make_haemoglobin_df(
        spark,
        *((value, timestamp_on_day(day)) for day, value in enumerate(values, start=1))
    )
    assert_rows(
        timelines.find_abnormal_episodes(decoded_df).drop("pat_code", "an_code"),
        [
            (1, LOW, timestamp_on_day(1), timestamp_on_day(3), timestamp_on_day(4), 2),
            (4, HIGH, timestamp_on_day(4), timestamp_on_day(4), timestamp_on_day(5), 1),
            (6, LOW, timestamp_on_day(6), timestamp_on_day(6), None, 1),
        ],
    )


def test_retest_deadline_is_inclusive_and_duplicates_are_not_retests(spark):
    after_deadline = timestamp_on_day(60) + INSTANT
    decoded_df = make_haemoglobin_df(
        spark,
        ("1", timestamp_on_day(0)),
        ("1", timestamp_on_day(30)),
        ("1", timestamp_on_day(30)),
        ("1", after_deadline),
    )
    missed_df = timelines.find_missed_retests(
        decoded_df, known_until=timestamp_on_day(90)
    )
    assert_rows(
        missed_df.select("row_id", "next_taken_at"),
        [(2, after_deadline), (3, after_deadline)],
    )


def test_thirty_day_window_includes_both_bounds(spark):
    results = [
        *(
            ("1", "HGB", timestamp_on_day(0)),
            ("1", "GLU", timestamp_on_day(30)),
            ("1", "GLU", timestamp_on_day(31)),
        ),
        *(
            ("2", "HGB", timestamp_on_day(0)),
            ("2", "GLU", timestamp_on_day(30) + INSTANT),
        ),
        *(("3", "HGB", timestamp_on_day(0)), ("3", "HGB", timestamp_on_day(1))),
    ]
    rows = [
        clinic.line(row_id, pat_code, an_code, "1", taken_at)
        for row_id, (pat_code, an_code, taken_at) in enumerate(results)
    ]
    flagged_df = timelines.flag_patients_in_window(
        filter_abnormal(clinic.decoded(spark, rows))
    )
    assert_rows(flagged_df, [(1, timestamp_on_day(30), timestamp_on_day(30), 2)])


def test_latest_result_ignores_null_timestamps_and_values(spark):
    decoded_df = make_haemoglobin_df(
        spark,
        ("1", timestamp_on_day(2)),
        ("200", timestamp_on_day(2)),
        (None, timestamp_on_day(3)),
        ("130", None),
    )
    assert_rows(
        follow_up.get_latest_results(decoded_df).select("row_id", "verdict"),
        [(2, HIGH)],
    )


def test_range_revision_applies_from_effective_time_and_replaces_both_bounds(spark):
    revisions = [
        (1, "HGB", timestamp_on_day(5), 0, 1),
        (2, "HGB", timestamp_on_day(5), None, 50),
        (3, "HGB", None, 0, 1),
    ]
    decoded_df = make_haemoglobin_df(
        spark,
        ("10", timestamp_on_day(5) - INSTANT),
        ("10", timestamp_on_day(5)),
        ("60", None, timestamp_on_day(6)),
    )
    as_of_df = norms.decode_as_of(
        decoded_df, create_literal_df(spark, revisions, schemas.NORM_REVISIONS)
    )
    assert_rows(
        as_of_df.select("row_id", "revision_id", "min_value", "verdict"),
        [(1, None, 120.0, LOW), (2, 2, None, None), (3, 2, None, HIGH)],
    )
