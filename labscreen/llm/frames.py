"""DataFrame and Column helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    transform,
)

from labscreen.operators.columns import named, require_columns

# ASCII whitespace, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    require_columns(docs, ["doc_id", "text"])
    return docs.select(doc_id(), text_or_empty().alias("text"))


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def row_as_struct(df: DataFrame) -> Column:
    """Wrap all columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(named, df.columns)).alias("row")


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(text, lit(f"[^{WHITESPACE_CHARS}]+")).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct from the named fields, in the given order."""
    return struct(*(value.alias(name) for name, value in fields.items()))
