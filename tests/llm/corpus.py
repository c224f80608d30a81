"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from labscreen.operators.columns import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ["th", "the", "ing", "er", "wh", "and", "ly", "ou"],
    "de": ["sch", "ung", "keit", "ü", "ein", "ß", "ver", "zu"],
    "ru": ["ст", "но", "ов", "при", "ть", "ый", "же", "ка"],
}
# Column names the operators use internally, for testing name collisions.
INTERNAL_COLUMN_NAMES = (
    "row key size digest claim winner place ticket verdict score fingerprint bucket spans terms "
    "offset weight name words text_hash cuts payload original json calls problems a.b"
).split()


def generate_text(seed: object, n_words: int, lang: str = "en") -> str:
    """Generate random words from a language's syllables, deterministically for a given seed."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=4)) for _ in range(n_words))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with a dummy column for each internal column name."""
    colliding_columns = {name: lit("other") for name in INTERNAL_COLUMN_NAMES}
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .withColumns(colliding_columns)
    )


def texts(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a test DataFrame from (doc_id, text) rows."""
    return table(spark, rows, "doc_id long, text string")
