"""Core screening logic: classify results and report patients with multiple abnormal results.

*Staged* rows are typed results. *Decoded* rows are the staged rows of known tests, with the
catalog's columns and a ``verdict``. *Abnormal* rows are the decoded rows with a non-null verdict.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from labscreen import schemas
from labscreen.functions.numbers import is_finite
from labscreen.functions.verdicts import is_abnormal, verdict, verdict_counts
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize

MIN_ABNORMAL = 2

# Tables with one row per test are joined to every result, so they are broadcast up to this size
# regardless of the session's threshold. Larger tables fall back to a salted shuffle join.
CATALOG_BROADCAST_BYTES = 32 << 20


def join_test_catalog(
    staged: DataFrame,
    catalog: DataFrame,
    how: str = "inner",
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Join results to a per-test lookup table on an exact match of ``an_code``."""
    return lookup_join(
        staged,
        catalog,
        "an_code",
        how,
        bounded_by=bounded_by,
        max_bytes=CATALOG_BROADCAST_BYTES,
    )


def join_patients(df: DataFrame, patients: DataFrame) -> DataFrame:
    """Inner join to the patient directory, dropping rows of unknown patients."""
    return lookup_join(df, patients, "pat_code")


def classify_results(joined: DataFrame) -> DataFrame:
    """Add ``verdict`` to results that already have their test type and reference range."""
    return joined.withColumn("verdict", verdict())


def decode_results(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify the staged results of known tests, including those of unknown patients."""
    return classify_results(join_test_catalog(staged, catalog))


def filter_abnormal(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows with a high, low or positive verdict."""
    return decoded.filter(is_abnormal())


def filter_measurements(decoded: DataFrame) -> DataFrame:
    """Return the decoded rows of numeric tests that have a finite value."""
    return decoded.filter(~col("is_qualitative") & is_finite("val"))


def count_abnormal_by_patient(abnormal: DataFrame) -> DataFrame:
    """Count rows (``n_abnormal``), distinct tests (``n_tests``) and each verdict per patient."""
    return abnormal.groupBy("pat_code").agg(
        count("*").alias("n_abnormal"),
        count_distinct("an_code").alias("n_tests"),
        *verdict_counts(),
    )


def flagged_patients(
    abnormal: DataFrame, min_abnormal: int = MIN_ABNORMAL, distinct_tests: bool = False
) -> DataFrame:
    """Filter ``count_abnormal_by_patient`` to patients with at least ``min_abnormal`` rows.

    With ``distinct_tests``, the threshold applies to distinct tests instead.
    """
    count_column = "n_tests" if distinct_tests else "n_abnormal"
    return count_abnormal_by_patient(abnormal).filter(col(count_column) >= min_abnormal)


def filter_flagged(
    abnormal: DataFrame, min_abnormal: int = MIN_ABNORMAL, distinct_tests: bool = False
) -> DataFrame:
    """Return all abnormal rows of flagged patients, including those missing from the directory."""
    materialized = materialize(abnormal)
    flagged = flagged_patients(materialized, min_abnormal, distinct_tests).select(
        "pat_code"
    )
    return lookup_join(
        materialized, flagged, "pat_code", "semi", bounded_by=materialized
    )


def build_report_lines(
    abnormal: DataFrame,
    patients: DataFrame,
    min_abnormal: int = MIN_ABNORMAL,
    distinct_tests: bool = False,
) -> DataFrame:
    """Return all abnormal rows of flagged patients in the directory, with their name and phone.

    Counts use an aggregation because a window would send all rows of a shared patient code to one
    task. This reads ``abnormal`` more than once, so callers should materialize it first.
    """
    flagged = flagged_patients(abnormal, min_abnormal, distinct_tests).select(
        "pat_code"
    )
    contacts = flagged.join(patients, "pat_code")
    return lookup_join(abnormal, contacts, "pat_code", bounded_by=patients)


def findings(decoded: DataFrame, *columns: str) -> DataFrame:
    """Materialize the patient, test, verdict and any extra ``columns`` of the abnormal rows."""
    abnormal = filter_abnormal(decoded)
    return materialize(
        abnormal.select("pat_code", "an_code", "test_name", "verdict", *columns)
    )


def select_report_columns(report_lines: DataFrame) -> DataFrame:
    """Select phone, patient name, test name and verdict, in that order."""
    return report_lines.select(*schemas.REPORT.names)


def abnormal_report(
    staged: DataFrame,
    catalog: DataFrame,
    patients: DataFrame,
    min_abnormal: int = MIN_ABNORMAL,
    distinct_tests: bool = False,
) -> DataFrame:
    """Build the patient contact report, with one row per abnormal result of each flagged patient.

    Duplicate results count towards ``min_abnormal`` unless ``distinct_tests`` is set. Patients are
    identified by code, never by name or phone. The staged rows are read once.
    """
    abnormal = findings(decode_results(staged, catalog))
    return select_report_columns(
        build_report_lines(abnormal, patients, min_abnormal, distinct_tests)
    )
