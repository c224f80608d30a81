"""Workbook-level validation. Loading is all-or-nothing for each workbook."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    format_string,
    isnotnull,
    lit,
    min_by,
    when,
)

from labscreen.operators.cleaning import get_accepted_rows, is_rejected
from labscreen.operators.skew import lookup_join

OK = "ok"
BAD_CELLS = "bad_cells"


def audit_workbooks(validated_scan_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return ``status``, ``detail``, ``n_rows`` and ``n_rejected`` for each scanned workbook.

    The status is the read error if the file was unreadable, 'bad_cells' if any row is rejected,
    and 'ok' otherwise. For 'bad_cells', the detail describes the first invalid cell.
    """
    rejected = isnotnull("sheet_row") & is_rejected()
    code_error = format_string(
        "Row %d: pat_code '%s' is %s", "sheet_row", "pat_code_cell", "pat_code_fault"
    )
    value_error = format_string(
        "Row %d: val '%s' is %s", "sheet_row", "val_cell", "val_fault"
    )
    row_error = when(isnotnull("pat_code_fault"), code_error).otherwise(value_error)
    n_rejected = count_if(rejected)
    first_error = min_by(when(rejected, row_error), when(rejected, col("sheet_row")))
    return validated_scan_df.groupBy(*key_cols).agg(
        coalesce(F.max("fault"), when(n_rejected > 0, BAD_CELLS), lit(OK)).alias(
            "status"
        ),
        coalesce(F.max("detail"), first_error).alias("detail"),
        count("sheet_row").alias("n_rows"),
        n_rejected.alias("n_rejected"),
    )


def get_rejected_workbooks(validated_scan_df: DataFrame) -> DataFrame:
    """Return ``source_file``, ``status`` and ``detail`` for workbooks that fail validation."""
    # Filter out valid rows before aggregating. The workbook-level row has no cells, so it counts
    # as rejected and passes the filter.
    audit_df = audit_workbooks(validated_scan_df.filter(is_rejected()), "source_file")
    return audit_df.filter(col("status") != OK).select(
        "source_file", "status", "detail"
    )


def get_loadable_rows(
    validated_df: DataFrame, rejected_files_df: DataFrame
) -> DataFrame:
    """Return the typed results whose ``source_file`` was not rejected."""
    return lookup_join(
        get_accepted_rows(validated_df),
        rejected_files_df.select("source_file"),
        "source_file",
        "anti",
    )
