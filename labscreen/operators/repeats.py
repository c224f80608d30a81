"""Deduplication of results and detection of duplicate files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    isnotnull,
    isnull,
    min_by,
    shiftleft,
    shiftright,
    struct,
    when,
    xxhash64,
)

from labscreen.operators.groups import n_rows
from labscreen.operators.sizes import (
    fits_broadcast,
    has_larger_sources,
    materialize_if_large,
)
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize, materialize_with_count

SAMPLE_KEY = ("pat_code", "an_code", "taken_at")
DEDUP_KEY = (*SAMPLE_KEY, "val", "simpl")

MAX_BROADCAST_HASHES = 4_000_000

_ID_BLOCK_BITS = 16
_FILE_CONTENT_COLUMNS = ("pat_code", "an_code", "val", "taken_at")


def deduplicate_results(
    rows: DataFrame, first_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Keep the first typed row per ``DEDUP_KEY``, ordered by ``first_by``, and all undated rows."""
    non_key_columns = struct(*(name for name in rows.columns if name not in DEDUP_KEY))
    first_row = min_by(non_key_columns, struct(*first_by)).alias("_first")
    groups = rows.groupBy(*DEDUP_KEY, _id_if_undated(rows))
    return groups.agg(first_row).select(*DEDUP_KEY, "_first.*")


def unseen_results(
    rows: DataFrame, seen: DataFrame, n_offered: int | None = None
) -> DataFrame:
    """Return the typed rows that have no duplicate in ``seen``. Undated rows are always kept.

    ``seen`` is usually much larger. If the incoming batch is small enough, its hashes are broadcast
    to prefilter ``seen``, so only rows with a matching hash are shuffled and compared in full.

    Prefiltering materializes the batch. It is skipped when ``n_offered``, the approximate batch row
    count, is given and the batch is too large or bigger than ``seen``. Each side is then read once.
    """
    candidates = seen.filter(isnotnull("taken_at")).select(*DEDUP_KEY, "row_id")
    is_large_batch = n_offered is not None and (
        n_offered > MAX_BROADCAST_HASHES or has_larger_sources(rows, seen)
    )
    if not is_large_batch and not fits_broadcast(candidates):
        rows, n_new = materialize_with_count(rows)
        if n_new <= MAX_BROADCAST_HASHES:
            key_hash = xxhash64(*DEDUP_KEY)
            new_hashes = broadcast(rows.select(key_hash.alias("new_hash")))
            candidates = candidates.join(
                new_hashes, key_hash == col("new_hash"), "semi"
            )
    join_conditions = [rows[name].eqNullSafe(candidates[name]) for name in DEDUP_KEY]
    return rows.join(
        candidates,
        [*join_conditions, _id_if_undated(rows) == _id_if_undated(candidates)],
        "anti",
    )


def rows_with_new_ids(rows: DataFrame, known: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ``key`` is not in ``known``.

    Both sides are checksummed in blocks of consecutive ids, and only blocks that differ are
    compared row by row. When ids increase over time, this avoids parsing or shuffling old rows.
    """
    block = shiftright(key, _ID_BLOCK_BITS).alias("_block")
    checksum = F.sum(xxhash64(key).cast("decimal(20, 0)")).alias("checksum")
    incoming_blocks, known_blocks = (
        df.groupBy(block).agg(n_rows(), checksum) for df in (rows, known)
    )
    changed_blocks = materialize(
        incoming_blocks.join(known_blocks, incoming_blocks.columns, "anti").select(
            "_block"
        )
    )
    [first_id] = changed_blocks.agg(shiftleft(F.min("_block"), _ID_BLOCK_BITS)).first()
    pruned_inputs = (
        df.filter(col(key) >= first_id).select("*", block) for df in (rows, known)
    )
    rows, known = (
        lookup_join(df, changed_blocks, "_block", "semi") for df in pruned_inputs
    )
    return rows.join(known, key, "anti").drop("_block")


def find_duplicate_results(staged: DataFrame) -> DataFrame:
    """Find samples reported more than once. ``n_values`` above 1 indicates conflicting values.

    Distinct counts of files and values shuffle each row three times, so a plain count first finds
    the few duplicate keys and only their rows go through the distinct aggregation.
    """
    dated = staged.filter(isnotnull("an_code") & isnotnull("taken_at"))
    dated = materialize_if_large(dated.select(*DEDUP_KEY, "source_file", "row_id"))
    counts = dated.groupBy(*SAMPLE_KEY).agg(n_rows())
    duplicate_keys = materialize(counts.filter(col("n_rows") > 1).select(*SAMPLE_KEY))
    return (
        lookup_join(dated, duplicate_keys, SAMPLE_KEY, "semi")
        .groupBy(*SAMPLE_KEY)
        .agg(
            n_rows(),
            count_distinct("source_file").alias("n_files"),
            count_distinct(struct("val", "simpl")).alias("n_values"),
            F.min("row_id").alias("first_row_id"),
        )
    )


def find_duplicate_files(raw: DataFrame) -> DataFrame:
    """Find files with the same rows as an earlier file, which is given as ``original_file``.

    A file's fingerprint is its row count and two sums of 64-bit row hashes. Sums ignore row order,
    reflect duplicate rows and allow partial aggregation, so no file is ever collected or sorted.
    Two different files collide on both sums with a probability of about 2^-128.
    """
    fingerprint_columns = ["n_rows", "first_sum", "second_sum"]
    fingerprints = raw.groupBy("source_file").agg(
        n_rows(),
        _sum_row_hashes(_FILE_CONTENT_COLUMNS).alias("first_sum"),
        _sum_row_hashes(_FILE_CONTENT_COLUMNS[::-1]).alias("second_sum"),
        F.min("received_at").alias("arrived_at"),
    )
    files = materialize(fingerprints)
    earliest_file = min_by("source_file", struct("arrived_at", "source_file"))
    originals = files.groupBy(*fingerprint_columns).agg(
        earliest_file.alias("original_file"), n_rows("n_files")
    )
    matched = lookup_join(
        files,
        originals.filter(col("n_files") > 1),
        fingerprint_columns,
        bounded_by=files,
    )
    duplicates = matched.filter(col("source_file") != col("original_file"))
    return duplicates.select("source_file", "original_file", "n_rows")


def _id_if_undated(rows: DataFrame) -> Column:
    """Return a key that keeps undated rows distinct, so identical ones cannot form a hot key."""
    return when(rows["taken_at"].isNull(), rows["row_id"]).otherwise(0)


def _sum_row_hashes(columns: Sequence[str]) -> Column:
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*(isnull(name) for name in columns), *columns)
    return F.sum(row_hash.cast("decimal(28,0)"))
