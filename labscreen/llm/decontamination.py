"""Detect benchmark passages in training documents, using spaced seeds to tolerate substitutions.

Benchmark seeds are joined with the seeds of every document, and each hit is then verified by
comparing the surrounding words one by one.

A benchmark that fits in one block is broadcast as the build side of a hash join, which avoids a
shuffle. A larger one stays distributed: seeds are prefiltered with a Bloom filter of bounded size
and shuffle-joined, and each text is then verified only against blocks it shares a seed with.
The number of passes over the corpus does not grow with the benchmark.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from labscreen.llm import arrays
from labscreen.llm.frames import (
    select_id_and_text,
    make_struct,
    text_or_empty,
    row_as_struct,
)
from labscreen.llm.spaced_seeds import (
    OVERLAP_SPANS_TYPE,
    OverlapRule,
    SeedBloomFilter,
    SeedIndex,
    build_seed_table,
)
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize, materialize_with_count

BLOCK_BYTES = 4 << 20
DEFAULT_RULE = OverlapRule()

# Approximate amount of text that one task verifies against a block at a time.
_SLICE_BYTES = 16 << 20
_VERIFIED_SCHEMA = pa.schema(
    [("digest", pa.string()), ("stretches", OVERLAP_SPANS_TYPE)]
)


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``n_words`` and ``overlaps``.

    The benchmark has ``item_id`` and ``text``. An overlap is a verified span with its ``start``
    and ``end`` in code points, its ``n_words``, and the smallest matching ``item_id``, so a passage
    shared by many items is listed once. ``block_bytes`` changes the plan, but never the result.

    Null or empty text on either side matches nothing, and long texts are searched in full. Each
    row is checked on its text alone, so ids may be null or duplicated.
    """
    n_words = aggregate("overlaps.n_words", lit(0).cast("long"), lambda acc, n: acc + n)
    return _with_overlaps(
        select_id_and_text(docs), benchmark, rule, block_bytes
    ).select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        n_words.alias("n_words"),
        "overlaps",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = DEFAULT_RULE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows whose text overlaps the benchmark, regardless of id. Clean duplicates are kept."""
    wrapped_docs = docs.select(row_as_struct(docs), text_or_empty().alias("text"))
    checked_docs = _with_overlaps(wrapped_docs, benchmark, rule, block_bytes)
    return checked_docs.where(size("overlaps") == 0).select("row.*")


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, block_bytes: int
) -> DataFrame:
    min_item_id = F.min(col("item_id").cast("long")).alias("item_id")
    items = materialize(
        benchmark.groupBy(text_or_empty().alias("text")).agg(min_item_id)
    )
    n_blocks = math.ceil((items.agg(_total_text_bytes()).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        search = SeedIndex(items.toArrow(), rule).search
        spans = arrays.map_texts(
            search, col("text"), from_arrow_type(OVERLAP_SPANS_TYPE)
        )
        return docs.withColumn(
            "overlaps", transform(spans, lambda s: s.dropFields("first_word"))
        )

    items = items.withColumn("block", pmod(xxhash64("text"), lit(n_blocks)))
    verified_spans = _verify_candidates(
        _find_candidates(docs.select("text"), items, rule), items, rule
    )
    overlaps = materialize(_merge_overlap_spans(verified_spans))
    joined = lookup_join(
        docs.withColumn("digest", _text_digest()), overlaps, "digest", "left"
    )
    return joined.withColumn("overlaps", coalesce("overlaps", array()))


def _find_candidates(
    texts: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each distinct ``text`` that has a benchmark seed, with its matching ``blocks``."""
    benchmark_seeds, n_seeds = materialize_with_count(
        build_seed_table(items, "block", rule).distinct()
    )
    # Hash collisions are harmless: colliding texts are just verified against extra blocks.
    texts = texts.withColumn("ticket", xxhash64("text"))
    text_seeds = build_seed_table(
        texts, "ticket", rule, SeedBloomFilter(benchmark_seeds, n_seeds)
    )
    hits = (
        lookup_join(text_seeds, benchmark_seeds, "seed", costly_rows=True)
        .groupBy("ticket")
        .agg(collect_set("block").alias("blocks"))
    )
    return materialize(lookup_join(texts, materialize(hits), "ticket").distinct())


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return one row per text ``digest`` and verified span. Hot blocks are salted across tasks."""

    def verify(texts: pa.Table, block: pa.Table) -> pa.Table:
        index = SeedIndex(block, rule)
        spans = [
            index.search(chunk["text"])
            for chunk in arrays.split_batches(texts.to_batches())
        ]
        return pa.table(
            [texts["digest"], pa.chunked_array(spans, OVERLAP_SPANS_TYPE)],
            schema=_VERIFIED_SCHEMA,
        )

    candidate_pairs = candidates.select(
        "text", _text_digest().alias("digest"), explode("blocks").alias("block")
    )
    n_slices = ceil(_total_text_bytes() / _SLICE_BYTES).alias("n_slices")
    slice_counts = materialize(candidate_pairs.groupBy("block").agg(n_slices))
    salt = pmod(xxhash64("digest"), "n_slices").alias("slice")
    all_salts = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
    texts = lookup_join(candidate_pairs, slice_counts, "block").select(
        "block", salt, "digest", "text"
    )
    blocks = items.join(slice_counts, "block").select(
        "block", all_salts, "item_id", "text"
    )
    return (
        texts.groupBy("block", "slice")
        .cogroup(blocks.groupBy("block", "slice"))
        .applyInArrow(verify, from_arrow_schema(_VERIFIED_SCHEMA))
        .select("digest", inline("stretches"))
    )


def _merge_overlap_spans(spans: DataFrame) -> DataFrame:
    """Return each digest's ``overlaps``, merging overlapping or adjacent spans across blocks."""
    window = Window.partitionBy("digest").orderBy("first_word")
    end_word = col("first_word") + col("n_words")
    prev_max_end = F.max(end_word).over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    overlap = make_struct(
        start=F.min("start"),
        end=F.max("end"),
        n_words=F.max(end_word) - F.min("first_word"),
        item_id=F.min("item_id"),
    )
    return (
        spans.withColumn("after_gap", col("first_word") > prev_max_end)
        .withColumn("n_gaps", count_if("after_gap").over(window))
        .groupBy("digest", "n_gaps")
        .agg(overlap.alias("overlap"))
        .groupBy("digest")
        .agg(array_sort(collect_list("overlap")).alias("overlaps"))
    )


def _text_digest() -> Column:
    return sha2("text", 256)


def _total_text_bytes() -> Column:
    return F.sum(octet_length("text"))
