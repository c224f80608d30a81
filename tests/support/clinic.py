"""A small synthetic clinic dataset, its hand-computed report, and helpers to build custom rows."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from labscreen import schemas
from labscreen.operators.cleaning import clean_results
from labscreen.operators.columns import create_literal_df
from labscreen.operators.screening import decode_results
from labscreen.vocabulary import HIGH, LOW, POSITIVE

NEW_YEAR = datetime(2025, 1, 1)

CATALOG = [
    ("HGB", "Haemoglobin", False, 120.0, 160.0, "blood"),
    ("GLU", "Glucose", False, 3.3, 5.5, "blood"),
    ("CRP", "CRP", False, None, 5.0, None),
    ("HBS", "HBsAg", True, None, None, "virus"),
    ("HCV", "Anti-HCV", True, None, None, "virus"),
]

PATIENTS = [
    *(
        (code, f"Patient {name}", f"555-010{code}")
        for code, name in enumerate("ABCDEF", start=1)
    ),
    (7, "Patient C", None),
    (8, "Patient H", "555-0108"),
]

SHEET = [
    # One high and one low result; the negative result is excluded from the report.
    *(("1", "HGB", "170"), ("1", "GLU", "2.9"), ("1", "HBS", "Отриц.")),
    # Positive results count as abnormal.
    *(("2", "HBS", "+"), ("2", "HCV", "Положит."), ("2", "HGB", "140")),
    # Reference range bounds are inclusive, so only one result is abnormal.
    *(("3", "HGB", "120"), ("3", "GLU", "5.5"), ("3", "HBS", "Положительно")),
    # A duplicate result counts twice.
    *(("4", "HGB", "100"), ("4", "HGB", "100"), ("4", "HCV", "Отр")),
    # Nulls and NaN are not abnormal.
    *(("5", "HGB", None), ("5", "GLU", "NAN"), ("5", "CRP", "9"), ("5", "HBS", "-")),
    # An unknown test code, and results that do not match the test's type.
    *(("6", "XXX", "999"), ("6", "HGB", "+"), ("6", "HBS", "1"), ("6", "GLU", "7")),
    # Truncated codes, padding and a one-sided range. Patient 7 has patient 3's name and no phone.
    *(("7.0", "CRP", " 12.5 "), ("7.9", "GLU", "-1")),
    # Flagged, but missing from the patients table.
    *(("99", "HGB", "10"), ("99", "GLU", "10")),
]

REPORT = [
    ("555-0101", "Patient A", "Haemoglobin", HIGH),
    ("555-0101", "Patient A", "Glucose", LOW),
    ("555-0102", "Patient B", "HBsAg", POSITIVE),
    ("555-0102", "Patient B", "Anti-HCV", POSITIVE),
    ("555-0104", "Patient D", "Haemoglobin", LOW),
    ("555-0104", "Patient D", "Haemoglobin", LOW),
    (None, "Patient C", "CRP", HIGH),
    (None, "Patient C", "Glucose", LOW),
]


def catalog(spark: SparkSession) -> DataFrame:
    """Return the clinic's test catalog."""
    return create_literal_df(spark, CATALOG, schemas.TEST_CATALOG)


def patients(spark: SparkSession) -> DataFrame:
    """Return the clinic's patients table."""
    return create_literal_df(spark, PATIENTS, schemas.PATIENTS)


def line(
    row_id, pat_code, an_code, val, taken=NEW_YEAR, received=None, file="a.xlsx"
) -> tuple:
    """Build a raw result row. The received time defaults to the sample collection time."""
    received_at = received or taken or NEW_YEAR
    return row_id, pat_code, an_code, val, taken, "L01", file, row_id + 1, received_at


def raw(spark: SparkSession, lines: Iterable[tuple] | None = None) -> DataFrame:
    """Build a raw results DataFrame from ``lines``, defaulting to the rows in ``SHEET``."""
    if lines is None:
        lines = [line(row_id, *cells) for row_id, cells in enumerate(SHEET, start=1)]
    return create_literal_df(spark, lines, schemas.RAW_RESULTS)


def staged(spark: SparkSession, lines: Iterable[tuple] | None = None) -> DataFrame:
    """Return the ``raw`` results after cleaning."""
    return clean_results(raw(spark, lines))


def decoded(spark: SparkSession, lines: Iterable[tuple] | None = None) -> DataFrame:
    """Return the ``staged`` results classified against the clinic's test catalog."""
    return decode_results(staged(spark, lines), catalog(spark))
