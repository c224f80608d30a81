"""Exact deduplication that handles very frequent texts (heavy hitters) separately to avoid skew.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group keeps the text with the most code points, breaking ties by smallest id, with null
ids last.

Misra-Gries summaries find candidate heavy hitters, and an exact count confirms them and selects the
row to keep. There are at most ``counters`` of them, so they are broadcast and their duplicates are
resolved map-side. Any other digest has at most 1 / (counters + 1) of the rows, and is shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from labscreen.llm.frames import WHITESPACE_CHARS, doc_id, text_or_empty, row_as_struct
from labscreen.operators.groups import n_rows
from labscreen.sources.scratch import materialize, materialize_with_count

HEAVY_HITTER_COUNTERS = 4096


def find_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Exactly one row per group is marked as kept, even if the top-ranked row occurs more than once.
    """
    # A unique id breaks all ties, so even copies of the top-ranked row are resolved map-side.
    sort_key = (
        _dedup_sort_key()
        .withField("serial", monotonically_increasing_id())
        .alias("claim")
    )
    doc_keys, n_docs = materialize_with_count(docs.select(_text_digest(), sort_key))
    heavy_hitters = broadcast(find_heavy_hitters(doc_keys, n_docs, counters))
    window = Window.partitionBy("digest")
    long_tail = doc_keys.join(heavy_hitters, "digest", "anti").withColumns(
        {
            "winner": F.min("claim").over(window),
            "group_size": count(lit(1)).over(window),
        }
    )
    return long_tail.unionByName(doc_keys.join(heavy_hitters, "digest")).select(
        "claim.doc_id",
        col("winner.doc_id").alias("keep_id"),
        "group_size",
        (col("claim.serial") == col("winner.serial")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, counters: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Keep one row per duplicate group. Heavy-hitter duplicates are dropped before the shuffle."""
    doc_keys, n_docs = materialize_with_count(
        docs.select(_text_digest(), _dedup_sort_key())
    )
    heavy_hitters = broadcast(find_heavy_hitters(doc_keys, n_docs, counters))
    window = Window.partitionBy("digest").orderBy("claim", xxhash64("row.text"))
    return (
        docs.select(row_as_struct(docs), _text_digest(), _dedup_sort_key())
        .join(heavy_hitters, "digest", "left")
        .filter(isnull("winner") | (col("claim") <= col("winner")))
        .withColumn("place", row_number().over(window))
        .filter(col("place") == 1)
        .select("row.*")
    )


def find_heavy_hitters(doc_keys: DataFrame, n_docs: int, counters: int) -> DataFrame:
    """Return each duplicated ``digest`` that occurs in over 1 / (counters + 1) of the rows.

    ``winner`` holds the digest's minimum sort key (``claim``).
    """
    summaries = doc_keys.select("digest").mapInArrow(
        partial(_summarise_digests, counters), "digest binary, weight long"
    )
    merged = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    candidates = merged.orderBy(desc("weight"), "digest").limit(counters)
    return materialize(
        doc_keys.join(broadcast(candidates), "digest", "semi")
        .groupBy("digest")
        .agg(F.min("claim").alias("winner"), n_rows("group_size"))
        .filter(col("group_size") > max(1, n_docs // (counters + 1)))
    )


def _summarise_digests(
    counters: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the Misra-Gries summary of a partition's digests, one batch at a time."""
    summary = None
    for batch in batches:
        unit_weights = pa.table(
            {"digest": batch["digest"], "weight": np.ones(len(batch), np.int64)}
        )
        combined = (
            unit_weights
            if summary is None
            else pa.concat_tables([summary, unit_weights])
        )
        sums = combined.group_by("digest", use_threads=False).aggregate(
            [("weight", "sum")]
        )
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table({"digest": sums["digest"], "weight": weights}).filter(
            weights > 0
        )
    if summary is not None:
        yield from summary.to_batches()


def _text_digest() -> Column:
    normalised_text = regexp_replace(text_or_empty(), f"[{WHITESPACE_CHARS}]+", "")
    return unhex(sha2(normalised_text, 256)).alias("digest")


def _dedup_sort_key() -> Column:
    """Build the key that ranks duplicates: longest text first, then smallest id, nulls last."""
    negated_length = (-length(text_or_empty())).alias("brevity")
    return struct(negated_length, isnull("doc_id").alias("nameless"), doc_id()).alias(
        "claim"
    )
