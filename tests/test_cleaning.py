"""Tests for parsing raw sheet rows into typed results. Malformed cells are synthetic."""

from math import nan

import pytest

from labscreen import schemas
from labscreen.errors import MissingColumnError
from labscreen.operators import cleaning, columns
from labscreen.operators.columns import create_literal_df
from labscreen.plans.context import Inputs
from labscreen.vocabulary import Vocabulary
from tests.support import brute_force, clinic
from tests.support.compare import assert_rows
from tests.support.odd_tables import read_table
from tests.support.sessions import physical_plan

CELLS_SCHEMA = "pat_code string, an_code string, val string"


def test_every_row_is_parsed_or_rejected_unchanged(spark, odd_dir):
    raw_rows = read_table(odd_dir, "raw_results")
    validated_df = Inputs(spark, odd_dir).checked
    parsed = {row: brute_force.parse_result(*row[1:4]) for row in raw_rows}
    accepted_df = cleaning.get_accepted_rows(validated_df).select(
        *schemas.STAGED_BY_ID.names
    )
    rejected_df = cleaning.get_rejected_rows(validated_df).select(
        *schemas.RAW_RESULTS.names
    )
    assert_rows(
        accepted_df, [(row[0], *result) for row, result in parsed.items() if result]
    )
    assert_rows(rejected_df, [row for row, result in parsed.items() if not result])


@pytest.mark.parametrize(
    "header",
    [
        ("Значение", "a.remark", "Код пациента", "Анализ"),
        ("VAL", "Значение", "PAT_CODE", "AN_CODE"),
    ],
)
def test_columns_resolve_to_leftmost_matching_header(spark, header):
    sheet_df = spark.createDataFrame([("1.5", "9", 12.9, "GLU")], header)
    staged_df = columns.conform_to_schema(
        cleaning.clean_results(sheet_df), schemas.STAGED
    )
    assert_rows(staged_df, [(12, "GLU", 1.5, None)])


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="val .*Значение"):
        cleaning.clean_results(clinic.raw(spark).drop("val"))
    with pytest.raises(MissingColumnError, match="simpl"):
        columns.conform_to_schema(clinic.staged(spark).drop("simpl"), schemas.STAGED)


def test_reports_rejection_reason_per_cell(spark):
    rows = [
        ("NA", "A", "1,5"),
        (None, "B", "NA"),
        ("1e30", "C", "1"),
        ("inf", "D", None),
    ]
    assert_rows(
        cleaning.get_rejected_cells(
            cleaning.validate_results(create_literal_df(spark, rows, CELLS_SCHEMA))
        ),
        [
            ("pat_code", "NA", "missing"),
            ("val", "1,5", "not_a_number"),
            ("pat_code", None, "missing"),
            ("pat_code", "1e30", "out_of_range"),
            ("pat_code", "inf", "not_a_number"),
        ],
    )


def test_supports_custom_vocabulary(spark):
    vocabulary = Vocabulary(negative=("neg", "0"), positive=("pos",), missing=("-999",))
    valid_rows = [("1", "NA", "pos"), ("2", "K", "0"), ("3", "K", "-999")]
    invalid_rows = [("-999", "K", "1"), ("5", "K", "+")]
    assert_rows(
        cleaning.clean_results(
            create_literal_df(spark, valid_rows + invalid_rows, CELLS_SCHEMA),
            vocabulary,
        ),
        [(1, "NA", None, "Y"), (2, "K", None, "N"), (3, "K", None, None)],
    )


def test_vocabulary_rejects_conflicting_missing_marker():
    with pytest.raises(ValueError, match="'-'"):
        Vocabulary(missing=("", "-"))


def test_strict_cleaning_matches_lenient_on_valid_rows(spark):
    lenient_df = clinic.staged(spark)
    strict_df = cleaning.clean_results_strict(clinic.raw(spark)).select(
        *lenient_df.columns
    )
    assert_rows(strict_df, lenient_df.collect())


def test_nan_becomes_null_in_all_floating_point_columns(spark):
    schema = "`a.b` double, f float, s string"
    df = create_literal_df(spark, [(nan, nan, "NaN"), (1.0, 2.0, "x")], schema)
    cleaned_df = columns.nan_to_null(df)
    assert cleaned_df.dtypes == df.dtypes
    assert_rows(cleaned_df, [(None, None, "NaN"), (1.0, 2.0, "x")])


def test_cells_are_parsed_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = physical_plan(
        Inputs(spark, sample_dir).abnormal.select("pat_code", "verdict")
    )
    assert len([node for node in plan.splitlines() if "RLIKE" in node]) == 1
    assert "struct<pat_code:string,an_code:string,val:string>" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


def test_preview_avoids_global_sort(spark, sample_dir):
    plan = physical_plan(
        columns.get_first_rows(Inputs(spark, sample_dir).staged, ["row_id"])
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
