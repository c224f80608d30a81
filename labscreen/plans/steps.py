"""Individual cleaning and screening steps, for tracing why a row was kept or dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from labscreen import schemas
from labscreen.functions import cells
from labscreen.operators import columns, screening
from labscreen.plans.context import Inputs
from labscreen.vocabulary import (
    MISSING_MARKERS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    RESULT_HEADERS,
)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename raw columns to the laboratories' headers so rows can be sent back to them."""
    headers = {aliases[0]: (name,) for name, aliases in RESULT_HEADERS.items()}
    raw_df = Inputs(spark, data_dir).raw.select("row_id", *RESULT_HEADERS)
    return columns.rename_columns(raw_df, headers)


def add_null_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a null ``simpl`` column to the raw cells to match the staging table's layout."""
    raw_df = Inputs(spark, data_dir).raw.select("row_id", *RESULT_HEADERS)
    return columns.add_null_column(raw_df, "simpl", "string")


def token_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each value cell against the negative and positive tokens."""
    is_negative = cells.is_token(col("val"), NEGATIVE_WORDS).alias("is_negative")
    is_positive = cells.is_token(col("val"), POSITIVE_WORDS).alias("is_positive")
    return _select_with_raw_cell(spark, data_dir, "val", is_negative, is_positive)


def qualitative_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each value cell to its qualitative flag, 'N' or 'Y'."""
    flag = cells.qualitative_flag(col("val")).alias("simpl")
    return _select_with_raw_cell(spark, data_dir, "val", flag)


def mask_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace qualitative tokens with null, leaving the other values for numeric parsing."""
    masked_value = cells.nullify_tokens(
        col("val"), NEGATIVE_WORDS + POSITIVE_WORDS
    ).alias("val")
    return _select_with_raw_cell(spark, data_dir, "val", masked_value)


def cast_measurement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each value cell as a measurement, returning null for NaN and non-numeric values."""
    measurement = cells.try_measurement(col("val")).alias("val")
    return columns.nan_to_null(
        _select_with_raw_cell(spark, data_dir, "val", measurement)
    )


def cast_patient_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each patient code, returning null if it is missing or invalid."""
    code = cells.try_patient_code(
        cells.nullify_tokens(col("pat_code"), MISSING_MARKERS)
    )
    return _select_with_raw_cell(spark, data_dir, "pat_code", code.alias("pat_code"))


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the prior load, since NaN sorts above every reference range."""
    return columns.nan_to_null(Inputs(spark, data_dir).prior_staged)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the cleaned results to the four-column staging schema, matching columns by name."""
    return columns.conform_to_schema(Inputs(spark, data_dir).staged, schemas.STAGED)


def join_test_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the test name, type, reference range and panel to cleaned results of known tests."""
    data = Inputs(spark, data_dir)
    staged_df = data.staged.select(*schemas.STAGED_BY_ID.names)
    return screening.join_test_catalog(staged_df, data.catalog)


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's verdict with the test type and reference range that determined it."""
    decoded_df = Inputs(spark, data_dir).decoded
    verdict_input_columns = ["val", "simpl", "is_qualitative", "min_value", "max_value"]
    return decoded_df.select("row_id", "an_code", *verdict_input_columns, "verdict")


def abnormal_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results that are high, low or positive."""
    return Inputs(spark, data_dir).abnormal.select(*schemas.DECODED_BY_ID.names)


def keep_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abnormal results of patient codes that have at least two.

    Includes codes that are missing from the patients table.
    """
    return screening.filter_flagged(abnormal_only(spark, data_dir))


def join_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abnormal results of known patients, with their names and phone numbers."""
    patients_df = Inputs(spark, data_dir).patients
    return screening.join_patients(abnormal_only(spark, data_dir), patients_df)


def report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four report columns for abnormal results of all known patients, flagged or not."""
    return screening.select_report_columns(join_patients(spark, data_dir))


def _select_with_raw_cell(
    spark: SparkSession, data_dir: str, name: str, *read_as: Column
) -> DataFrame:
    return Inputs(spark, data_dir).raw.select(
        "row_id", col(name).alias("cell"), *read_as
    )
