"""Tests for audits and repairs against hand-computed results. Malformed cells are synthetic."""

import pytest

from labscreen import schemas
from labscreen.operators import linking, quality, repairs, repeats
from labscreen.operators.cleaning import validate_results
from labscreen.operators.columns import create_literal_df
from tests.support import clinic
from tests.support.clinic import line
from tests.support.compare import assert_rows
from tests.support.sessions import physical_plan


def test_screening_funnel_accounts_for_every_row(spark):
    validated_df = validate_results(clinic.raw(spark))
    assert_rows(
        quality.screening_funnel(
            validated_df, clinic.catalog(spark), clinic.patients(spark)
        ),
        [
            ("rejected", 0, 0),
            ("unknown_test", 1, 1),
            ("no_verdict", 10, 6),
            ("single_abnormal", 3, 3),
            ("unknown_patient", 2, 1),
            ("reported", len(clinic.REPORT), 4),
        ],
    )


def test_repairs_only_unambiguous_values(spark):
    cases = {
        "1,5\xa0": (1.5, None, True),
        " ОТРИЦ. ": (None, "N", True),
        "Положительный": (None, "Y", True),
        **dict.fromkeys(["<5", "1,5,5", "отр..", "Oтр", "1 500"], (None, None, False)),
    }
    raw_df = clinic.raw(
        spark, [line(n, "1", "GLU", cell) for n, cell in enumerate(cases)]
    )
    repaired_df = repairs.repair_values(validate_results(raw_df)).drop(
        "pat_code", "an_code"
    )
    assert_rows(
        repaired_df, [(n, *expected) for n, expected in enumerate(cases.values())]
    )


def test_suggests_closest_test_code(spark):
    cases = {
        " glu": ("GLU", 0, 1),
        "НGB": ("HGB", 1, 1),
        "HB": ("HBS", 1, 2),
        "GLUC1": ("GLU", 2, 1),
        "GLUCOSE": (None, None, 0),
    }
    staged_df = clinic.staged(
        spark, [line(1, "1", code, "1") for code in [*cases, "GLU", None]]
    )
    suggestions_df = repairs.suggest_test_codes(staged_df, clinic.catalog(spark))
    assert_rows(
        suggestions_df, [(code, 1, *expected) for code, expected in cases.items()]
    )


def test_duplicate_results_are_compared_by_parsed_value(spark):
    cells = zip("AABBCCD", ["0", "-0.0", "-", "Отр", "5", None, "5"], strict=True)
    staged_df = clinic.staged(
        spark, [line(n, "1", *pair) for n, pair in enumerate(cells)]
    )
    duplicates_df = repeats.find_duplicate_results(staged_df).select(
        "an_code", "n_values"
    )
    assert_rows(duplicates_df, [("A", 1), ("B", 1), ("C", 2)])


@pytest.mark.parametrize("max_hashes", [1, 100])
def test_drops_existing_results_with_or_without_broadcast(
    cluster, monkeypatch, max_hashes
):
    monkeypatch.setattr(repeats, "MAX_BROADCAST_HASHES", max_hashes)
    existing_rows = [line(1, "1", None, "0"), line(2, "1", None, "0", taken=None)]
    new_rows = [
        line(3, "1", None, "-0.0"),
        line(4, "1", None, "0", taken=None),
        line(5, "1", "A", "0"),
    ]
    unseen_df = repeats.unseen_results(
        clinic.staged(cluster, new_rows), clinic.staged(cluster, existing_rows)
    )
    assert ("Broadcast" in physical_plan(unseen_df)) == (len(new_rows) <= max_hashes)
    assert_rows(unseen_df.select("row_id"), [(4,), (5,)])


@pytest.mark.parametrize("n_offered, by_hash", [(2, True), (10**9, False)])
def test_broadcasts_hashes_only_for_small_batches(cluster, n_offered, by_hash):
    existing_df = clinic.staged(cluster, [line(n, "1", None, str(n)) for n in range(9)])
    new_df = clinic.staged(
        cluster, [line(10, "1", None, "0"), line(11, "1", None, None)]
    )
    unseen_df = repeats.unseen_results(new_df, existing_df, n_offered)
    assert ("Broadcast" in physical_plan(unseen_df)) == by_hash
    assert_rows(unseen_df.select("row_id"), [(11,)])


def test_duplicate_files_require_the_same_multiset_of_rows(spark):
    row_a = ("1", "HGB", None)
    row_b = ("2", "GLU", "5")
    files = {
        "first": [row_a, row_a, row_b],
        "reordered": [row_b, row_a, row_a],
        "other counts": [row_a, row_b, row_b],
        "cell moved": [row_a, ("1", None, "HGB"), row_b],
        "letter moved": [row_a, row_a, ("2G", "LU", "5")],
    }
    raw_rows = [
        line(1, *cells, file=name) for name, rows in files.items() for cells in rows
    ]
    assert_rows(
        repeats.find_duplicate_files(clinic.raw(spark, raw_rows)),
        [("reordered", "first", 3)],
    )


def test_suggests_links_for_matching_patients_unless_already_linked(spark):
    patient_rows = [
        (1, "Пациент А", "+7 000 000-00-01"),
        (2, " пациент  а", "8 (000) 0000001"),
        (3, "Пациент А", "0000000001"),
        (4, "Пациент Б", "0000000001"),
        *((code, "Пациент В", "000-01") for code in (5, 6)),
    ]
    links_df = create_literal_df(spark, [(1, 3, 9), (2, 9, 1)], schemas.PATIENT_LINKS)
    patients_df = create_literal_df(spark, patient_rows, schemas.PATIENTS)
    assert_rows(
        linking.suggest_links(patients_df, linking.resolve_person_codes(links_df)),
        [(2, 1, 3)],
    )
