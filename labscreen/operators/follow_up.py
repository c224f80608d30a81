"""Follow-up reports for flagged patients: call lists, unreachable patients and status changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from labscreen.functions.numbers import is_finite
from labscreen.functions.verdicts import has_result, is_abnormal
from labscreen.operators.columns import create_literal_df
from labscreen.operators.groups import get_last_per_group, n_rows
from labscreen.operators.screening import (
    MIN_ABNORMAL,
    count_abnormal_by_patient,
    filter_abnormal,
)
from labscreen.vocabulary import HIGH, LOW

# Number of digits in a phone number, excluding the country code or trunk prefix.
PHONE_DIGITS = 10


def build_call_list(
    abnormal: DataFrame, patients: DataFrame, min_abnormal: int = MIN_ABNORMAL
) -> DataFrame:
    """Return one row per flagged patient in the directory, with their distinct ``findings``.

    A patient has at most two findings per catalog test, regardless of their row count.
    """
    finding = concat_ws(": ", coalesce("test_name", "an_code"), "verdict")
    patient_summary = abnormal.groupBy("pat_code").agg(
        n_rows("n_abnormal"),
        sort_array(collect_set(finding)).alias("findings"),
        F.max("taken_at").alias("last_abnormal_at"),
    )
    return (
        patient_summary.filter(col("n_abnormal") >= min_abnormal)
        .join(patients, "pat_code")
        .select(
            "pat_code",
            "phone",
            "patient_name",
            "n_abnormal",
            "findings",
            "last_abnormal_at",
        )
    )


def find_unreachable_patients(
    abnormal: DataFrame, patients: DataFrame, min_abnormal: int = MIN_ABNORMAL
) -> DataFrame:
    """Return flagged patients with no usable phone, and the lab of their latest abnormal result."""
    patient_summary = abnormal.groupBy("pat_code").agg(
        n_rows("n_abnormal"),
        max_by("lab_code", struct("received_at", "row_id")).alias("lab_code"),
    )
    phone_lengths = patients.select(
        "pat_code", zeroifnull(regexp_count("phone", lit("[0-9]"))).alias("n_digits")
    )
    n_digits = col("n_digits")
    reason = (
        when(isnull(n_digits), "no_card")
        .when(n_digits == 0, "no_phone")
        .when(n_digits < PHONE_DIGITS, "short_phone")
    )
    return (
        patient_summary.filter(col("n_abnormal") >= min_abnormal)
        .join(phone_lengths, "pat_code", "left")
        .select("pat_code", "n_abnormal", reason.alias("reason"), "lab_code")
        .filter(isnotnull("reason"))
    )


def get_latest_results(decoded: DataFrame, *columns: str) -> DataFrame:
    """Return the verdict and given columns of the latest result per patient and test.

    Blank results are ignored, and undated results are treated as the oldest.
    """
    keys = ["pat_code", "an_code"]
    order_cols = ["taken_at", "row_id"]
    results = decoded.filter(has_result()).select(
        *keys, *order_cols, "verdict", *columns
    )
    return get_last_per_group(results, keys, order_cols)


def build_latest_results_report(
    decoded: DataFrame, patients: DataFrame, min_abnormal: int = MIN_ABNORMAL
) -> DataFrame:
    """Build the report using only tests whose latest result is abnormal."""
    # The window runs on one row per patient and test, so the catalog bounds its partition size.
    n_tests = count("*").over(Window.partitionBy("pat_code"))
    latest_abnormal = filter_abnormal(
        get_latest_results(decoded, "test_name")
    ).withColumn("n_tests", n_tests)
    return (
        latest_abnormal.filter(col("n_tests") >= min_abnormal)
        .join(patients, "pat_code")
        .select(
            "pat_code",
            "an_code",
            "row_id",
            "phone",
            "patient_name",
            "test_name",
            "verdict",
        )
    )


def compute_flag_changes(
    decoded_previous: DataFrame,
    decoded_current: DataFrame,
    min_abnormal: int = MIN_ABNORMAL,
) -> DataFrame:
    """Label patients flagged in either of two loads as 'new', 'still', 'cleared' or 'untested'."""
    previous = filter_abnormal(decoded_previous).select(
        "pat_code", "verdict", lit(False).alias("now")
    )
    current = decoded_current.select("pat_code", "verdict", lit(True).alias("now"))
    is_current = col("now")
    counts = (
        previous.unionByName(current)
        .groupBy("pat_code")
        .agg(
            count_if(~is_current).alias("n_before"),
            count_if(is_current & is_abnormal()).alias("n_now"),
            bool_or(is_current).alias("tested"),
        )
    )
    was_flagged = col("n_before") >= min_abnormal
    is_flagged = col("n_now") >= min_abnormal
    status = (
        when(was_flagged & is_flagged, "still")
        .when(is_flagged, "new")
        .when(col("tested"), "cleared")
        .otherwise("untested")
    )
    flagged = counts.filter(was_flagged | is_flagged)
    return flagged.select("pat_code", "n_before", "n_now", status.alias("status"))


def sweep_thresholds(
    abnormal: DataFrame, patients: DataFrame, max_threshold: int = 10
) -> DataFrame:
    """Compute the report size at each threshold up to ``max_threshold``, by 'rows' and 'tests'."""
    patient_counts = count_abnormal_by_patient(abnormal).join(
        patients, "pat_code", "semi"
    )
    unpivoted = patient_counts.selectExpr(
        "n_abnormal",
        "stack(2, 'rows', n_abnormal, 'tests', n_tests) AS (counted_by, reach)",
    )
    thresholds = sequence(lit(1), least("reach", lit(max_threshold)).cast("int"))
    thresholds_met = unpivoted.select(
        "counted_by", explode(thresholds).alias("threshold"), "n_abnormal"
    )
    grid = create_literal_df(
        abnormal.sparkSession,
        [
            (counted_by, n, None)
            for counted_by in ("rows", "tests")
            for n in range(1, max_threshold + 1)
        ],
        "counted_by string, threshold int, n_abnormal long",
    )
    return (
        thresholds_met.unionByName(grid)
        .groupBy("counted_by", "threshold")
        .agg(
            count("n_abnormal").alias("n_patients"),
            zeroifnull(F.sum("n_abnormal")).alias("n_report_rows"),
        )
    )


def find_top_deviations(decoded: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the patients furthest above and below each test's reference interval.

    Patients are ranked by their most extreme result. Spark applies the row number limit before the
    shuffle, so each window partition receives at most ``top_n`` rows per task.
    """
    value = col("val")
    is_high = col("verdict") == HIGH
    out_of_range = decoded.filter(col("verdict").isin(HIGH, LOW) & is_finite(value))
    excess = when(is_high, value - col("max_value")).otherwise(col("min_value") - value)
    sort_key = when(is_high, -value).otherwise(value)
    sortable_row = struct(sort_key, "row_id", "val", excess.alias("excess"))
    extremes = out_of_range.groupBy("an_code", "verdict", "pat_code").agg(
        F.min(sortable_row).alias("worst")
    )
    rank = row_number().over(Window.partitionBy("an_code", "verdict").orderBy("worst"))
    top_deviations = extremes.withColumn("rank_no", rank).filter(
        col("rank_no") <= top_n
    )
    return top_deviations.select(
        "an_code",
        "verdict",
        "rank_no",
        "worst.row_id",
        "pat_code",
        "worst.val",
        "worst.excess",
    )
