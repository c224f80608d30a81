"""Expressions for parsing spreadsheet cells, which are ingested as strings.

The ``try_`` functions return null for an unparseable cell; their strict counterparts fail the job.
Every cast is guarded, because Spark's casts are more permissive (``1.5d``, ``0x1p3``) and their
handling of malformed input depends on the session's ANSI mode. Typical cells take a fast path of a
few byte comparisons; only unusual ones fall back to a regular expression.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    length,
    lit,
    raise_error,
    regexp_replace,
    substring,
    when,
)

from labscreen.vocabulary import (
    NEGATIVE_FLAG,
    NEGATIVE_WORDS,
    POSITIVE_FLAG,
    POSITIVE_WORDS,
)

ASCII_SPACE = " \t\n\v\f\r"

# Possessive quantifiers prevent backtracking, so a long cell is matched or rejected in one pass.
_UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_NUMBER_PATTERN = rf"\A\s*+[+-]?+{_UNSIGNED_NUMBER_PATTERN}\s*+\z"
_NUMBER_OR_INFINITY_PATTERN = (
    rf"\A\s*+[+-]?+(?:{_UNSIGNED_NUMBER_PATTERN}|(?i:inf|infinity))\s*+\z"
)
_NAN_PATTERN = r"\A\s*+[+-]?+(?i:nan)\s*+\z"
_DIGIT_AFTER_19_NINES = r"(?<=9{19}|[9.]{20})[0-9]"

# Number of significant decimal digits that a double is guaranteed to preserve.
_DOUBLE_DIGITS = 15


def is_token(cell: Column, tokens: Sequence[str]) -> Column:
    """Return whether the cell exactly matches a token. A null cell yields false, not null."""
    return coalesce(cell.isin(list(tokens)), lit(False))


def nullify_tokens(
    cell: Column, tokens: Sequence[str], parsed: Column | None = None
) -> Column:
    """Return null if the cell matches a token, otherwise ``parsed`` (by default, the cell)."""
    return when(~cell.isin(list(tokens)), cell if parsed is None else parsed)


def qualitative_flag(
    cell: Column,
    negative: Sequence[str] = NEGATIVE_WORDS,
    positive: Sequence[str] = POSITIVE_WORDS,
) -> Column:
    """Map negative tokens to 'N', positive tokens to 'Y' and anything else to null."""
    is_negative = cell.isin(list(negative))
    is_positive = cell.isin(list(positive))
    return when(is_negative, NEGATIVE_FLAG).when(is_positive, POSITIVE_FLAG)


def is_numeric_string(cell: Column) -> Column:
    """Return whether the cell is an ASCII number with optional sign, decimal point and exponent."""
    return cell.rlike(_NUMBER_PATTERN)


def try_measurement(cell: Column) -> Column:
    """Parse a number, 'inf', 'infinity' or 'nan' to the nearest double; otherwise return null."""
    # Commas are excluded from the fast path only because they are common and a failed cast is slow.
    return (
        when(_starts_and_ends_with_digit(cell, without="xX,"), cell.try_cast("double"))
        .when(cell.rlike(_NUMBER_OR_INFINITY_PATTERN), cell.try_cast("double"))
        .when(cell.rlike(_NAN_PATTERN), float("nan"))
    )


def try_patient_code(cell: Column) -> Column:
    """Parse a number's exact integer part as a long; return null if invalid or on overflow."""
    is_integer = _starts_and_ends_with_digit(cell, without=".eE")
    return when(is_integer, cell.try_cast("long")).when(
        is_numeric_string(cell), _truncate_to_long(cell)
    )


def to_measurement(cell: Column) -> Column:
    """Like ``try_measurement``, but unparseable text fails the job. Nulls are preserved."""
    parse_error = when(cell.isNotNull(), _raise_cell_error("Not a measurement", cell))
    return coalesce(try_measurement(cell), parse_error)


def to_patient_code(cell: Column) -> Column:
    """Like ``try_patient_code``, but a null or unparseable code fails the job."""
    return coalesce(
        try_patient_code(cell), _raise_cell_error("Not a patient code", cell)
    )


def _starts_and_ends_with_digit(cell: Column, without: str) -> Column:
    """Return whether the cell starts and ends with a digit and has no character in ``without``."""
    starts_with_digit = (cell >= "0") & (cell < ":")
    condition = starts_with_digit & lit("0123456789").contains(substring(cell, -1, 1))
    for char in without:
        condition &= ~cell.contains(char)
    return condition


def _truncate_to_long(numeric_str: Column) -> Column:
    """Return the integer part of a numeric string, or null if it overflows 64 bits.

    Codes may exceed 2^53, so long strings are cast via decimal rather than double. The decimal cast
    rounds at the 19th fractional digit, which can only carry into the integer part across 19 nines.
    A digit after 19 nines is never part of a 64-bit integer, so it is zeroed to prevent the carry.
    """
    as_double = numeric_str.try_cast("double")
    is_short = length(numeric_str) <= _DOUBLE_DIGITS
    exact_limit = when(is_short, 10.0**_DOUBLE_DIGITS).otherwise(1.0)
    as_decimal = regexp_replace(numeric_str, _DIGIT_AFTER_19_NINES, "0").try_cast(
        "decimal(38,19)"
    )
    fast_path = when(F.abs(as_double) < exact_limit, as_double.try_cast("long"))
    return fast_path.when(F.abs(as_double) < 1e19, as_decimal.try_cast("long"))


def _raise_cell_error(message: str, cell: Column) -> Column:
    return raise_error(format_string(f"{message}: '%s'", cell))
