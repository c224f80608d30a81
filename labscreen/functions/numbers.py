"""Helpers for handling NaN and infinity in doubles. Spark sorts NaN above every number."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, nanvl


def without_nan(col: Column | str) -> Column:
    """Replace NaN with null."""
    return nanvl(col, lit(None))


def is_finite(col: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(col) < float("inf")


def clamp(col: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clamp a non-null value to the range [lower, upper]."""
    return least(greatest(col, lit(lower)), lit(upper))
