"""Parse and validate raw spreadsheet cells into typed results.

A result has a patient (``pat_code``), a test (``an_code``) and either a measurement (``val``) or
a qualitative outcome (``simpl``, 'Y' or 'N'). Both are null for a blank cell. Cleaning needs no
shuffle or Python UDF, and supports streaming DataFrames. Extra input columns are passed through.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from labscreen.functions import cells
from labscreen.functions.numbers import without_nan
from labscreen.operators.columns import named, nan_to_null, rename_columns
from labscreen.vocabulary import RESULT_HEADERS, DEFAULT_VOCABULARY, Vocabulary

MISSING = "missing"
OUT_OF_RANGE = "out_of_range"
NOT_A_NUMBER = "not_a_number"

_RAW_CELL_COLUMNS = {
    "pat_code": "pat_code_cell",
    "an_code": "an_code_cell",
    "val": "val_cell",
}
_ERROR_COLUMNS = {"pat_code": "pat_code_fault", "val": "val_fault"}
_TYPED_COLUMNS = ("pat_code", "an_code", "val", "simpl")


def validate_results(
    raw_df: DataFrame, spelling: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return every raw row with its typed columns and any validation errors.

    The raw values are kept in ``pat_code_cell``, ``an_code_cell`` and ``val_cell``.
    ``pat_code_fault`` and ``val_fault`` hold the reason a cell failed to parse, or null.
    """
    renamed_df = rename_columns(raw_df, RESULT_HEADERS)
    raw_exprs = {
        raw_col: col(name).cast("string") for name, raw_col in _RAW_CELL_COLUMNS.items()
    }
    parsed_df = renamed_df.withColumns(raw_exprs).withColumns(
        _build_cast_exprs(spelling)
    )
    # With a plain projection, the optimizer would copy the parsing into every downstream filter
    # and join condition. A one-row generator acts as a barrier, so each cell is parsed once.
    passthrough_cols = [
        named(name) for name in parsed_df.columns if name not in _TYPED_COLUMNS
    ]
    barrier_df = parsed_df.select(
        *passthrough_cols, inline(array(struct(*_TYPED_COLUMNS)))
    )
    return barrier_df.withColumns(
        {**_build_error_exprs(spelling), "val": without_nan("val")}
    )


def is_rejected() -> Column:
    """Return whether a validated row has a cell that failed to parse."""
    return isnull("pat_code") | isnotnull("val_fault")


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the typed results of the rows that passed validation."""
    return validated_df.filter(~is_rejected()).drop(
        *_RAW_CELL_COLUMNS.values(), *_ERROR_COLUMNS.values()
    )


def restore_raw_values(validated_df: DataFrame) -> DataFrame:
    """Replace the typed columns of validated rows with their raw values."""
    return validated_df.drop(*_TYPED_COLUMNS).withColumnsRenamed(
        {v: k for k, v in _RAW_CELL_COLUMNS.items()}
    )


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their raw values."""
    return restore_raw_values(validated_df.filter(is_rejected()))


def get_rejected_cells(validated_df: DataFrame) -> DataFrame:
    """Return one row per invalid cell, with its ``column_name``, raw ``cell`` and ``reason``."""
    error_structs = [
        struct(
            lit(name).alias("column_name"),
            col(_RAW_CELL_COLUMNS[name]).alias("cell"),
            col(error_col).alias("reason"),
        )
        for name, error_col in _ERROR_COLUMNS.items()
    ]
    exploded_df = validated_df.filter(is_rejected()).select(
        "*", inline(array(*error_structs))
    )
    errors_df = exploded_df.filter(isnotnull("reason"))
    return errors_df.drop(
        *_TYPED_COLUMNS, *_RAW_CELL_COLUMNS.values(), *_ERROR_COLUMNS.values()
    )


def clean_results(
    raw_df: DataFrame, spelling: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse raw rows into typed results, dropping invalid rows. Duplicates are kept."""
    return get_accepted_rows(validate_results(raw_df, spelling))


def clean_results_strict(
    raw_df: DataFrame, spelling: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Parse all raw rows into typed results. Writing them fails if a cell cannot be parsed."""
    patient_code, test_code, value = (
        cells.nullify_tokens(col(name).cast("string"), spelling.missing)
        for name in _RAW_CELL_COLUMNS
    )
    cast_exprs = {
        "pat_code": cells.to_patient_code(patient_code),
        "an_code": test_code,
        "val": cells.to_measurement(cells.nullify_tokens(value, spelling.words)),
        "simpl": cells.qualitative_flag(value, spelling.negative, spelling.positive),
    }
    return nan_to_null(rename_columns(raw_df, RESULT_HEADERS).withColumns(cast_exprs))


# Cached because building these expressions takes longer than running a small micro-batch.
@cache
def _build_cast_exprs(spelling: Vocabulary) -> dict[str, Column]:
    patient_code, test_code, value = map(col, _RAW_CELL_COLUMNS.values())
    non_numeric_tokens = spelling.missing + spelling.words
    return {
        "pat_code": cells.nullify_tokens(
            patient_code, spelling.missing, cells.try_patient_code(patient_code)
        ),
        "an_code": cells.nullify_tokens(test_code, spelling.missing),
        "val": cells.nullify_tokens(
            value, non_numeric_tokens, cells.try_measurement(value)
        ),
        "simpl": cells.qualitative_flag(value, spelling.negative, spelling.positive),
    }


@cache
def _build_error_exprs(spelling: Vocabulary) -> dict[str, Column]:
    patient_code, _, value = (
        cells.nullify_tokens(col(name), spelling.missing)
        for name in _RAW_CELL_COLUMNS.values()
    )
    patient_code_error = (
        when(isnull(patient_code), MISSING)
        .when(cells.is_numeric_string(patient_code), OUT_OF_RANGE)
        .otherwise(NOT_A_NUMBER)
    )
    is_unparseable = isnull("val") & isnull("simpl") & isnotnull(value)
    return {
        "pat_code_fault": when(isnull("pat_code"), patient_code_error),
        "val_fault": when(is_unparseable, NOT_A_NUMBER),
    }
