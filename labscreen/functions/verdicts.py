"""Expressions for classifying a parsed result against its test's reference range."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, isnull, lit, when

from labscreen.functions.numbers import without_nan
from labscreen.vocabulary import HIGH, LOW, NO_VERDICT, POSITIVE, POSITIVE_FLAG


def verdict(min_col: str = "min_value", max_col: str = "max_value") -> Column:
    """Classify as high, low or positive from ``val``, ``simpl``, ``is_qualitative`` and the bounds.

    The reference range is inclusive, and a null or NaN bound means unbounded. Returns null for
    normal, negative and missing results, and when the result type does not match the test type.
    """
    is_qualitative = col("is_qualitative")
    value = without_nan("val")
    qualitative_verdict = when(col("simpl") == POSITIVE_FLAG, POSITIVE)
    numeric_verdict = when(value > without_nan(max_col), HIGH).when(
        value < without_nan(min_col), LOW
    )
    return when(is_qualitative, qualitative_verdict).when(
        ~is_qualitative, numeric_verdict
    )


def fill_null_label(label: Column | str) -> Column:
    """Replace a null label with 'none'."""
    return coalesce(label, lit(NO_VERDICT))


def is_abnormal() -> Column:
    """Return whether a decoded result has a non-null verdict."""
    return isnotnull("verdict")


def has_result() -> Column:
    """Return whether a parsed row has a measurement or a qualitative outcome."""
    return isnotnull("val") | isnotnull("simpl")


def lacks_reference_range() -> Column:
    """Return whether a test is numeric and both of its bounds are null or NaN."""
    bound = coalesce(without_nan("min_value"), without_nan("max_value"))
    return ~col("is_qualitative") & isnull(bound)


def verdict_counts() -> list[Column]:
    """Return the aggregate expressions ``n_high``, ``n_low`` and ``n_positive``."""
    verdict_col = col("verdict")
    aliases = {HIGH: "n_high", LOW: "n_low", POSITIVE: "n_positive"}
    return [
        count_if(verdict_col == label).alias(name) for label, name in aliases.items()
    ]
