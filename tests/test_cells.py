"""Tests for parsing individual cells. Malformed values are synthetic."""

from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from labscreen.functions import cells
from labscreen.operators.columns import create_literal_df
from labscreen.vocabulary import NEGATIVE_WORDS
from tests.support import brute_force
from tests.support.sessions import create_isolated_session

MEASUREMENTS = {
    "5": 5.0,
    "+5": 5.0,
    "-1": -1.0,
    "-0": -0.0,
    ".5": 0.5,
    "5.": 5.0,
    "1E-3": 0.001,
    "1e3": 1000.0,
    "1e999": inf,
    "1e-999": 0.0,
    " 1.5 ": 1.5,
    "\t\v1.5\f\r\n": 1.5,
    "inf": inf,
    " +Inf ": inf,
    "-INFINITY": -inf,
    "NAN": nan,
    "+nan": nan,
    **dict.fromkeys(
        ["1,5", "<5", "1.5d", "1f", "1_0", "0x1p3", "0X1P3", "1.2.3", "1 2", "1e"]
    ),
    **dict.fromkeys(
        ["", " ", ".", "5\xa0", "5\x00", "\x1f5", "１２", "1２3", "ınf", "--1", "отр"]
    ),
    None: None,
}

PATIENT_CODES = {
    **dict.fromkeys(
        ["12", "12.0", "12.9", "0012", "1.2E+1", " +12\n", "12." + "9" * 40], 12
    ),
    **dict.fromkeys([".9", "-0.9", "1e-400", "0e999999999999", "." + "9" * 40], 0),
    "-12.9": -12,
    "0" * 60 + "7": 7,
    "9" * 40 + "e-38": 99,
    "1e18": 10**18,
    "1234567891e9": 1234567891 * 10**9,
    "9.007199254741e15": 9007199254741000,
    "9007199254740993": 2**53 + 1,
    "9007199254740993.9": 2**53 + 1,
    "9223372036854775807.9": 2**63 - 1,
    "-9223372036854775808.9": -(2**63),
    **dict.fromkeys(
        ["9223372036854775808", "-9223372036854775809", "1e19", "1e400", "9" * 50]
    ),
    **dict.fromkeys(
        ["inf", "nan", "abc", "1 2", "1-2", "12L", "12\x01", "\x7f12", "1,0", ""]
    ),
    None: None,
}

_digits = st.text("0123456789", max_size=22) | st.text("09", max_size=45)
_numerals = st.builds(
    "{}{}{}{}{}{}".format,
    st.sampled_from(["", "", "-", "+", " "]),
    _digits,
    st.sampled_from(["", "."]),
    _digits,
    st.just("") | st.integers(-45, 25).map("e{}".format),
    st.sampled_from(["", "", "", "\n", "d"]),
)
_cells = _numerals | st.text("0123456789.eE+-, \t\x00xpdfnaiNI_", max_size=7)


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "legacy"])
def session(request, spark):
    return create_isolated_session(spark, {"spark.sql.ansi.enabled": request.param})


def read(session, function, texts) -> list:
    df = create_literal_df(session, [(text,) for text in texts], "cell string")
    return [
        value for (value,) in df.coalesce(1).select(function(col("cell"))).collect()
    ]


def test_parses_measurements(session):
    actual = read(session, cells.try_measurement, MEASUREMENTS)
    assert repr(dict(zip(MEASUREMENTS, actual, strict=True))) == repr(MEASUREMENTS)


def test_parses_patient_codes(session):
    actual = read(session, cells.try_patient_code, PATIENT_CODES)
    assert dict(zip(PATIENT_CODES, actual, strict=True)) == PATIENT_CODES


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(_cells, min_size=40, max_size=60))
def test_parsing_matches_reference_implementation(session, texts):
    codes = read(session, cells.try_patient_code, texts)
    assert codes == list(map(brute_force.patient_code, texts))
    measurements = read(session, cells.try_measurement, texts)
    assert repr(measurements) == repr(list(map(brute_force.measurement, texts)))


def test_qualitative_flag_requires_exact_case_sensitive_match(spark):
    tokens = ["Отриц.", "Отр", "-", "Положительно", "Положит.", "+"]
    non_tokens = ["отр", "Отр.", "Отрицательно", "Положительный", " + ", "-1", "", None]
    flags = read(spark, cells.qualitative_flag, tokens + non_tokens)
    assert flags == [*"NNNYYY", *[None] * len(non_tokens)]


def test_token_matching_is_null_safe(spark):
    texts = ["-", "5", None]
    assert read(spark, lambda c: cells.is_token(c, NEGATIVE_WORDS), texts) == [
        True,
        False,
        False,
    ]
    assert read(spark, lambda c: cells.nullify_tokens(c, NEGATIVE_WORDS), texts) == [
        None,
        "5",
        None,
    ]


def test_strict_casts_accept_valid_input(session):
    assert read(session, cells.to_measurement, ["1.5", None]) == [1.5, None]
    assert read(session, cells.to_patient_code, ["12.9"]) == [12]


@pytest.mark.parametrize(
    ("function", "text", "message"),
    [
        (cells.to_measurement, "1.5d", "Not a measurement: '1.5d'"),
        (cells.to_patient_code, "abc", "Not a patient code: 'abc'"),
        (cells.to_patient_code, None, "Not a patient code"),
    ],
)
def test_strict_casts_raise_with_invalid_value_in_message(
    session, function, text, message
):
    with pytest.raises(Exception, match=message):
        read(session, function, [text])
