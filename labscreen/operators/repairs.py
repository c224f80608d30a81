"""Suggested fixes for malformed values and test codes. Loads never apply them automatically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_set,
    explode,
    get,
    inline_outer,
    isnotnull,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    upper,
    when,
)

from labscreen.functions.cells import ASCII_SPACE, qualitative_flag, try_measurement
from labscreen.functions.numbers import without_nan
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import CATALOG_BROADCAST_BYTES, join_test_catalog
from labscreen.operators.skew import lookup_join

# Alternative spellings of qualitative results, in lower case and without a trailing full stop.
LENIENT_NEGATIVE_TOKENS = ("отр", "отриц", "отрицательно", "отрицательный", "-")
LENIENT_POSITIVE_TOKENS = ("положит", "положительно", "положительный", "+")

_TRIM_CHARS = ASCII_SPACE + "\N{NO-BREAK SPACE}"


def repair_values(checked: DataFrame) -> DataFrame:
    """Leniently reparse the rows that were rejected only for an invalid value.

    Handles decimal commas, surrounding no-break spaces and alternative qualitative spellings.
    Ambiguous values, such as '<5', stay null with ``repaired`` set to false.
    """
    candidates = checked.filter(isnotnull("pat_code") & isnotnull("val_fault"))
    trimmed = btrim("val_cell", lit(_TRIM_CHARS))
    token = regexp_replace(lower(trimmed), r"\.\z", "")
    flag = qualitative_flag(token, LENIENT_NEGATIVE_TOKENS, LENIENT_POSITIVE_TOKENS)
    measurement = try_measurement(replace(trimmed, lit(","), lit(".")))
    return candidates.select(
        "row_id",
        "pat_code",
        "an_code",
        without_nan(measurement).alias("val"),
        flag.alias("simpl"),
        (isnotnull(flag) | isnotnull(measurement)).alias("repaired"),
    )


def suggest_test_codes(
    staged: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Suggest the nearest catalog code for each unknown code, by case-insensitive edit distance.

    Uses symmetric delete matching: strings within n edits become equal after at most n deletions
    from each. Joining on deletion variants limits the pairs compared without missing any match.
    ``suggestion`` is the first, in sort order, of the ``n_candidates`` codes tied for nearest.
    """
    normalized_code = upper(btrim("an_code", lit(ASCII_SPACE)))
    known_codes = catalog.select(
        col("an_code").alias("candidate"), normalized_code.alias("meant")
    )
    max_length = known_codes.agg(F.max(length("meant"))).first()[0] or 0
    variant_index = (
        _explode_deletion_variants(known_codes, "meant", max_edits, max_length)
        .groupBy("remnant")
        .agg(collect_set(struct("candidate", "meant")).alias("codes"))
    )

    unmatched = join_test_catalog(staged.filter(isnotnull("an_code")), catalog, "anti")
    unknown_codes = (
        unmatched.groupBy("an_code").agg(n_rows()).withColumn("typed", normalized_code)
    )
    variants = _explode_deletion_variants(
        unknown_codes, "typed", max_edits, max_length + max_edits
    )
    matched = lookup_join(
        variants,
        variant_index,
        "remnant",
        "left",
        bounded_by=catalog,
        max_bytes=_catalog_size_limit(max_length),
    )
    distance = levenshtein("typed", "meant")
    scored_candidate = when(
        distance <= max_edits, struct(distance.alias("distance"), "candidate")
    )
    ranked = (
        matched.select("an_code", "n_rows", "typed", inline_outer("codes"))
        .groupBy("an_code", "n_rows")
        .agg(sort_array(collect_set(scored_candidate)).alias("near"))
    )
    best_match = get("near", 0)
    tied_matches = F.filter(
        "near", lambda candidate: candidate["distance"] == best_match["distance"]
    )
    return ranked.select(
        "an_code",
        "n_rows",
        best_match["candidate"].alias("suggestion"),
        best_match["distance"].alias("distance"),
        size(tied_matches).cast("long").alias("n_candidates"),
    )


def _catalog_size_limit(max_length: int) -> int:
    """Return the maximum catalog size, in bytes, for broadcasting its deletion variant index.

    The index holds up to ``max_length ** 2`` entries per code.
    """
    return CATALOG_BROADCAST_BYTES // max(max_length, 1) ** 2


def _explode_deletion_variants(
    df: DataFrame, column: str, max_deletions: int, max_length: int
) -> DataFrame:
    """Explode ``column`` into ``remnant`` variants with up to ``max_deletions`` characters removed.

    Strings longer than ``max_length`` cannot match any code, so they yield only the original.
    """
    variant = col("remnant")
    max_position = when(length(column) <= max_length, length(variant)).otherwise(0)
    position = col("_place")
    next_variant = when(position == 0, variant).otherwise(
        overlay(variant, lit(""), position, 1)
    )
    df = df.withColumn("remnant", col(column))
    for _ in range(max_deletions):
        df = df.withColumn("_place", explode(sequence(lit(0), max_position)))
        df = df.withColumn("remnant", next_variant).drop("_place")
    return df
