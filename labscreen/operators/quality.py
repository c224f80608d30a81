"""Data quality checks for rows that screening drops or cannot classify, which the report omits."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    regexp_replace,
    when,
    zeroifnull,
)

from labscreen.functions.cells import is_token
from labscreen.functions.numbers import without_nan
from labscreen.functions.times import period_start
from labscreen.functions.verdicts import (
    has_result,
    is_abnormal,
    lacks_reference_range,
    verdict,
)
from labscreen.operators.cleaning import is_rejected
from labscreen.operators.columns import create_literal_df
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import MIN_ABNORMAL, join_test_catalog
from labscreen.operators.skew import lookup_join
from labscreen.vocabulary import MISSING_MARKERS

LATE_AFTER = timedelta(days=7)

FUNNEL_OUTCOMES = (
    "rejected",
    "unknown_test",
    "no_verdict",
    "single_abnormal",
    "unknown_patient",
    "reported",
)


def summarize_unrecognised_values(checked: DataFrame) -> DataFrame:
    """Group unparseable values by ``shape``: the text with each run of digits replaced by '9'."""
    unparsed = checked.filter(isnotnull("val_fault"))
    return unparsed.groupBy(
        regexp_replace("val_cell", "[0-9]+", "9").alias("shape")
    ).agg(
        n_rows(),
        count_distinct("val_cell").alias("n_texts"),
        count_distinct("source_file").alias("n_files"),
        min_by("val_cell", "row_id").alias("example"),
    )


def compute_file_quality(
    checked: DataFrame,
    catalog: DataFrame,
    patients: DataFrame,
    late_after: timedelta = LATE_AFTER,
) -> DataFrame:
    """Count total rows, rejected rows and quality issues in accepted rows per ``source_file``.

    A file has several rows per patient, so rows are aggregated before the patient directory join.
    """
    is_accepted = ~is_rejected()
    metric_conditions = {
        "n_rows": lit(True),
        "n_rejected": is_rejected(),
        "n_blank": is_accepted & ~has_result(),
        "n_unknown_test": is_accepted & isnull("known_test"),
        "n_unknown_patient": is_accepted,
        "n_undated": is_accepted & isnull("taken_at"),
        "n_late": is_accepted & (col("received_at") > col("taken_at") + late_after),
    }
    patient_counts = (
        join_test_catalog(
            checked, _select_keys_with_flag(catalog, "an_code", "known_test"), "left"
        )
        .groupBy("source_file", "pat_code")
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    patient_keys = _select_keys_with_flag(patients, "pat_code", "known_patient")
    n_unknown_patient = when(
        isnull("known_patient"), col("n_unknown_patient")
    ).otherwise(0)
    return (
        lookup_join(patient_counts, patient_keys, "pat_code", "left", costly_rows=True)
        .withColumn("n_unknown_patient", n_unknown_patient)
        .groupBy("source_file")
        .agg(*(F.sum(name).alias(name) for name in metric_conditions))
    )


def compute_lab_turnaround(decoded: DataFrame) -> DataFrame:
    """Compute abnormal result turnaround in whole hours, per laboratory and month received.

    ``median_hours`` and ``p95_hours`` are nearest-rank percentiles. Undated and future-dated
    results are excluded. The quantiles are exact and come from an hourly histogram, so the window
    holds one row per hour rather than one per result.
    """
    elapsed = col("received_at") - col("taken_at")
    hours = call_function("div", elapsed, lit(timedelta(hours=1))).alias("hours")
    histogram = (
        decoded.filter(is_abnormal() & (elapsed >= timedelta(0)))
        .groupBy(
            "lab_code", period_start("received_at", "month").alias("month_start"), hours
        )
        .agg(n_rows())
    )
    month_window = Window.partitionBy("lab_code", "month_start")
    cumulative_share = F.sum("n_rows").over(month_window.orderBy("hours")) / F.sum(
        "n_rows"
    ).over(month_window)
    quantiles = [
        F.min(when(col("share") >= probability, col("hours"))).alias(name)
        for name, probability in (
            ("median_hours", 0.5),
            ("p95_hours", 0.95),
            ("max_hours", 1.0),
        )
    ]
    by_month = histogram.withColumn("share", cumulative_share).groupBy(
        "lab_code", "month_start"
    )
    return by_month.agg(F.sum("n_rows").alias("n_abnormal"), *quantiles)


def screening_funnel(
    checked: DataFrame,
    catalog: DataFrame,
    patients: DataFrame,
    min_abnormal: int = MIN_ABNORMAL,
) -> DataFrame:
    """Count rows and patients per outcome in ``FUNNEL_OUTCOMES``. Each input row has exactly one.

    The input is aggregated to at most three rows per patient before the patient directory join.
    """
    joined = join_test_catalog(
        checked, catalog.withColumn("known_test", lit(True)), "left"
    )
    row_outcome = (
        when(is_rejected(), "rejected")
        .when(isnull("known_test"), "unknown_test")
        .when(isnull(verdict()), "no_verdict")
    )
    patient_code = when(~is_rejected(), col("pat_code"))
    counts = joined.groupBy(
        patient_code.alias("pat_code"), row_outcome.alias("own_fate")
    ).agg(n_rows())
    patient_outcome = (
        when(col("n_rows") < min_abnormal, "single_abnormal")
        .when(isnull("known_patient"), "unknown_patient")
        .otherwise("reported")
    )
    outcomes = counts.join(
        _select_keys_with_flag(patients, "pat_code", "known_patient"),
        "pat_code",
        "left",
    ).select(coalesce("own_fate", patient_outcome).alias("fate"), "n_rows", "pat_code")
    zero_counts = create_literal_df(
        checked.sparkSession,
        [(outcome, 0, None) for outcome in FUNNEL_OUTCOMES],
        outcomes.schema,
    )
    return (
        outcomes.unionByName(zero_counts)
        .groupBy("fate")
        .agg(F.sum("n_rows").alias("n_rows"), count("pat_code").alias("n_patients"))
    )


def find_unknown_codes(
    staged: DataFrame, catalog: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count rows per test or patient code missing from the lookup tables, in a single scan."""
    codes = staged.selectExpr(
        "row_id", "stack(2, an_code, NULL, NULL, pat_code) AS (an_code, pat_code)"
    )
    code_counts = codes.groupBy("an_code", "pat_code").agg(
        n_rows(), F.min("row_id").alias("first_row_id")
    )
    not_in_catalog = join_test_catalog(code_counts, catalog.select("an_code"), "anti")
    unknown = not_in_catalog.join(patients, "pat_code", "anti").select(
        when(isnull("pat_code"), "test").otherwise("patient").alias("kind"),
        coalesce("an_code", col("pat_code").cast("string")).alias("code"),
        "n_rows",
        "first_row_id",
    )
    return unknown.filter(isnotnull("code"))


def find_unclassified_results(decoded: DataFrame) -> DataFrame:
    """Return the results that could not be classified, each with a ``reason``."""
    is_type_mismatch = when(col("is_qualitative"), isnotnull("val")).otherwise(
        isnotnull("simpl")
    )
    reason = (
        when(~has_result(), "no_value")
        .when(isnull("is_qualitative"), "unknown_kind")
        .when(is_type_mismatch, "wrong_kind")
        .when(lacks_reference_range(), "no_norm")
    )
    unclassified = decoded.filter(~is_abnormal() & isnotnull(reason))
    return unclassified.select("row_id", "pat_code", "an_code", reason.alias("reason"))


def audit_catalog(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per test and ``problem``, with the number of raw rows using that test code."""
    usage = raw.groupBy("an_code").agg(n_rows("n_results"))
    name_counts = catalog.groupBy("test_name").agg(n_rows("n_namesakes"))
    tests = catalog.join(name_counts, "test_name", "left").join(
        usage, "an_code", "left"
    )
    has_name = coalesce(length("test_name") > 0, lit(False))
    checks = {
        "no_name": ~has_name,
        "shared_name": has_name & (col("n_namesakes") > 1),
        "unknown_kind": isnull("is_qualitative"),
        "no_norm": lacks_reference_range(),
        "inverted_norm": without_nan("min_value") > without_nan("max_value"),
        "marker_code": is_token(col("an_code"), MISSING_MARKERS),
        "unused": isnull("n_results"),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    return tests.select(
        "an_code",
        explode(problems).alias("problem"),
        zeroifnull("n_results").alias("n_results"),
    )


def _select_keys_with_flag(lookup: DataFrame, key: str, flag_column: str) -> DataFrame:
    return lookup.select(key, lit(True).alias(flag_column))
