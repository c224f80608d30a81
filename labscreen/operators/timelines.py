"""Time series analysis of each patient's results, ordered by sample time."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from labscreen.functions.numbers import is_finite
from labscreen.functions.times import (
    epoch_micros,
    duration_micros,
    timestamp_literal,
    time_bucket_index,
)
from labscreen.functions.verdicts import has_result, is_abnormal
from labscreen.operators.history import (
    running_max,
    running_min,
    total,
    with_running_aggregates,
)
from labscreen.operators.screening import MIN_ABNORMAL, filter_measurements
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize
from labscreen.vocabulary import VERDICTS

SERIES_KEY = ("pat_code", "an_code")

_SAMPLE_ORDER = ("taken_at", "row_id")
_THIRTY_DAYS = timedelta(days=30)


def filter_dated_results(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows that have a sample time and a non-blank result."""
    return decoded.filter(isnotnull("taken_at") & has_result())


def compute_result_deltas(decoded: DataFrame) -> DataFrame:
    """Compare each measurement with the patient's previous measurement of the same test.

    ``is_jump`` is true when the absolute change exceeds the width of the reference range, and null
    when the test has no valid finite range.
    """
    lower = col("min_value")
    upper = col("max_value")
    range_width = when(
        is_finite(lower) & is_finite(upper) & (lower <= upper), upper - lower
    )
    measurements = filter_dated_results(filter_measurements(decoded)).select(
        *SERIES_KEY, *_SAMPLE_ORDER, "val", range_width.alias("width")
    )
    previous = running_max(struct(*_SAMPLE_ORDER, "val"))
    with_previous = with_running_aggregates(
        measurements, SERIES_KEY, _SAMPLE_ORDER, {"previous": previous}
    )
    delta = col("val") - col("previous.val")
    elapsed_micros = epoch_micros("taken_at") - epoch_micros("previous.taken_at")
    return with_previous.filter(isnotnull("previous")).select(
        "row_id",
        *SERIES_KEY,
        col("previous.row_id").alias("previous_row_id"),
        delta.alias("delta"),
        (elapsed_micros / duration_micros(timedelta(days=1))).alias("days_between"),
        (F.abs(delta) > col("width")).alias("is_jump"),
    )


def find_abnormal_episodes(decoded: DataFrame) -> DataFrame:
    """Find runs of consecutive results with the same verdict, per patient and test.

    Uses gaps and islands: the rows of a run, and the row that ends it, all have the same number of
    preceding rows without that verdict. Grouping by that number gives the run and its ``ended_at``.
    """
    results = filter_dated_results(decoded).select(
        *SERIES_KEY, *_SAMPLE_ORDER, "verdict"
    )
    aggregates = {"n_before": total(lit(1))}
    run_structs = []
    for i, label in enumerate(VERDICTS):
        is_member = equal_null("verdict", lit(label))
        count_column = f"n_alike_{i}"
        aggregates[count_column] = total(is_member.cast("int"))
        run_struct = struct(lit(label), col("n_before") - col(count_column), is_member)
        run_structs.append(when(is_member | (col(count_column) > 0), run_struct))
    with_run_ids = with_running_aggregates(
        results, SERIES_KEY, _SAMPLE_ORDER, aggregates
    ).select(
        *SERIES_KEY,
        *_SAMPLE_ORDER,
        "n_before",
        inline(array(*run_structs)).alias("verdict", "run_no", "member"),
    )
    is_member = col("member")
    taken_at = col("taken_at")
    runs = (
        with_run_ids.filter(is_abnormal())
        .groupBy(*SERIES_KEY, "verdict", "run_no")
        .agg(
            min_by("row_id", when(is_member, col("n_before"))).alias("first_row_id"),
            F.min(when(is_member, taken_at)).alias("started_at"),
            F.max(when(is_member, taken_at)).alias("last_seen_at"),
            F.min(when(~is_member, taken_at)).alias("ended_at"),
            count_if(is_member).alias("n_results"),
        )
    )
    return runs.filter(col("n_results") > 0).select(
        "first_row_id",
        *SERIES_KEY,
        "verdict",
        "started_at",
        "last_seen_at",
        "ended_at",
        "n_results",
    )


def find_missed_retests(
    decoded: DataFrame, known_until: datetime, within: timedelta = _THIRTY_DAYS
) -> DataFrame:
    """Find abnormal results that were not followed by a retest in the ``within`` period.

    Deadlines after ``known_until`` do not count as missed yet. A result with the same sample time
    does not count as a retest.
    """
    # Order by negated timestamp so that the running aggregate covers later rows.
    results = filter_dated_results(decoded).select(
        "row_id",
        *SERIES_KEY,
        "verdict",
        "taken_at",
        (-epoch_micros("taken_at")).alias("countdown"),
    )
    aggregates = {"next_taken_at": running_min(col("taken_at"))}
    with_next = with_running_aggregates(
        results, SERIES_KEY, ["countdown"], aggregates, ties=True
    )
    deadline = col("taken_at") + within
    is_missed = isnull("next_taken_at") | (col("next_taken_at") > deadline)
    is_due = deadline <= timestamp_literal(known_until.isoformat())
    return with_next.filter(is_abnormal() & is_missed & is_due).drop("countdown")


def flag_patients_in_window(
    abnormal: DataFrame, span: timedelta = _THIRTY_DAYS, min_tests: int = MIN_ABNORMAL
) -> DataFrame:
    """Flag patients with at least ``min_tests`` distinct abnormal tests in a sliding window.

    Each window has length ``span`` and ends at an abnormal result. Returns the first and last
    sample times at which the threshold was met, and the maximum number of distinct tests.
    """
    dated = materialize(
        abnormal.filter(isnotnull("taken_at")).select(*SERIES_KEY, "taken_at")
    )
    # The count only increases at sample times, but a flagged interval can end between two samples.
    flagged_periods = (
        _count_active_tests(dated, span)
        .filter(col("n_tests") >= min_tests)
        .groupBy("pat_code")
        .agg(
            F.min("since").alias("first_flagged_at"),
            F.max("until").alias("flagged_until"),
            F.max("n_tests").alias("max_tests"),
        )
    )
    return (
        lookup_join(dated, flagged_periods, "pat_code", bounded_by=dated)
        .filter(col("taken_at") <= col("flagged_until"))
        .groupBy("pat_code", "first_flagged_at", "max_tests")
        .agg(F.max("taken_at").alias("last_flagged_at"))
        .select("pat_code", "first_flagged_at", "last_flagged_at", "max_tests")
    )


def _count_active_tests(dated: DataFrame, span: timedelta) -> DataFrame:
    """Count each patient's active tests per interval from ``since`` to ``until``.

    A test stays active for ``span`` after each result, so its results within one time bucket of
    that length form a contiguous interval. Aggregating to one row per patient, test and bucket
    keeps the partitions of both windows small.
    """
    intervals = dated.groupBy(*SERIES_KEY, time_bucket_index("taken_at", span)).agg(
        F.min("taken_at").alias("start"), (F.max("taken_at") + span).alias("end")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("start")
    opens_interval = ~equal_null(
        lag("end").over(series_window) >= col("start"), lit(True)
    )
    closes_interval = ~equal_null(
        lead("start").over(series_window) <= col("end"), lit(True)
    )
    boundaries = intervals.repartition("pat_code").select(
        "pat_code",
        when(opens_interval, col("start")).alias("start"),
        when(closes_interval, col("end")).alias("end"),
    )
    events = boundaries.selectExpr(
        "pat_code", "stack(2, start, 1, `end`, -1) AS (since, step)"
    )
    # Intervals are inclusive at both ends, so start events sort before end events on ties.
    patient_window = Window.partitionBy("pat_code").orderBy("since", desc("step"))
    cumulative_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events.filter(isnotnull("since")).select(
        "pat_code",
        "since",
        lead("since").over(patient_window).alias("until"),
        F.sum("step").over(cumulative_window).alias("n_tests"),
    )
