"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source's documents are concatenated in random order and repeated until the source reaches its
target word count. That stream is split into blocks, giving each source an exact block quota. A
binary tree over the output shards splits the quotas: each node samples its left child's blocks from
its own without replacement. The shards have exactly the distribution of a global shuffle of all
blocks, without a global sort. Each shard takes its own range of a permutation of every source's
blocks and shuffles those blocks locally.

Only built-in functions are used, and all randomness derives from the seed and the row contents.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    array_sort,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from labscreen.llm.frames import (
    WHITESPACE_CHARS,
    doc_id,
    make_struct,
    text_or_empty,
    word_count,
)
from labscreen.llm.sampling import multivariate_hypergeometric, permute_rank
from labscreen.sources.scratch import materialize, materialize_with_count

MAX_REPEATS = 3
BLOCK_WORDS = 1024
MAX_SOURCES = 10_000

_BLOCKS_PER_SHARD, _MIN_SHARDS = 4096, 8
_LEVELS_PER_TASK = 6
_ROWS_PER_BUCKET, _MIN_BUCKET_BITS = 100_000, 8


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan. ``pieces`` maps document word ranges to shards and holds no text.

    Rows are identified by ``key``, which combines the id with a content hash. Null ids are
    supported, and duplicate rows are each counted.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame
    seed: int

    def taken(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, source size and target, and words sampled."""
        # Only empty documents can share an offset with another document.
        join_keys = ["source_no", "offset", "size"]
        sampled_counts = self.pieces.groupBy(*join_keys).agg(
            F.sum("n_words").alias("taken")
        )
        return (
            self.documents.join(sampled_counts, join_keys, "left")
            .join(broadcast(self.sources), "source_no")
            .select(
                "key.doc_id",
                "size",
                "source_size",
                "target",
                coalesce("taken", lit(0)).alias("taken"),
                "source",
            )
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Return the planned pieces with their text from ``docs``, sorted within each shard."""
        # Keep each word's trailing whitespace so that concatenating the pieces restores the text.
        words = regexp_extract_all(
            "text",
            lit(
                f"(?:^[{WHITESPACE_CHARS}]+)?[^{WHITESPACE_CHARS}]+[{WHITESPACE_CHARS}]*"
            ),
            0,
        )
        tokenised = (
            docs.select(_row_key(self.seed), text_or_empty().alias("text"))
            .dropDuplicates(["key"])
            .select("key", words.alias("words"))
        )
        text = array_join(F.slice("words", col("first_word") + 1, col("n_words")), "")
        return (
            self.pieces.join(tokenised, "key")
            .join(broadcast(self.sources), "source_no")
            .select(
                *("shard", "position", "block_offset", "key.doc_id", "source"),
                *("epoch", "first_word", "n_words", text.alias("text")),
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "position", "block_offset")
        )


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Build a weight column from a source-to-weight mapping. Unlisted sources get weight 0."""
    weight = lit(0.0)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return weight


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources in code point order, nulls last."""
    return get(
        lit([float(weight) for weight in weights]), col("source_no") % len(weights)
    )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    n_shards: int | None = None,
    seed: int = 0,
    max_sources: int = MAX_SOURCES,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_no`` and ``source_size``; null or negative
    weights count as 0. Targets are capped at ``max_repeats`` times the source size, and the excess
    is redistributed to the other sources by weight. Each source contributes its target, rounded to
    a whole word, and repeat counts of documents within a source differ by at most one.

    A null source is treated as a separate source. Null or blank texts have size 0 and contribute
    nothing, and long texts span multiple blocks. The sources table is broadcast and ranked in a
    single task, so more than ``max_sources`` sources raises ``ValueError``.
    """
    source = col("source").cast("string").alias("source")
    doc_sizes, n_docs = materialize_with_count(
        docs.select(_row_key(seed), source, word_count(text_or_empty()).alias("size"))
    )
    source_sizes, n_sources = materialize_with_count(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    if n_sources > max_sources:
        raise ValueError(
            f"There are {n_sources} sources, more than max_sources={max_sources}"
        )
    sources = materialize(
        _allocate_source_targets(source_sizes, weight, share, max_repeats)
        .withColumn("n_taken", F.round("target").cast("long"))
        .withColumn("quota", ceil(col("n_taken") / block_words))
    )

    source_lookup = broadcast(sources.select(col("source").alias("name"), "source_no"))
    docs_with_source_no = doc_sizes.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    )
    documents = materialize(_with_word_offsets(docs_with_source_no, n_docs))
    doc_blocks = _split_into_blocks(
        documents.join(broadcast(sources), "source_no"), block_words
    )
    pieces = doc_blocks.join(
        _assign_blocks_to_shards(sources, n_shards, seed), ["source_no", "block"]
    )
    return MixPlan(sources, documents, pieces, seed)


def _row_key(seed: int) -> Column:
    row_hash = xxhash64(
        lit(seed), doc_id(), col("source").cast("string"), text_or_empty()
    )
    # Cast to the exact type of the materialized key so that joins on it reuse its partitioning.
    return (
        struct(row_hash, doc_id())
        .cast("struct<ticket: long, doc_id: long>")
        .alias("key")
    )


def _allocate_source_targets(
    source_sizes: DataFrame, weight: Column, share: float, max_repeats: int
) -> DataFrame:
    """Allocate by water-filling: each source gets the same multiple of its weight, or its cap."""
    global_window = Window.partitionBy(lit(0))
    source_no = row_number().over(global_window.orderBy(asc_nulls_last("source"))) - 1
    weighted = source_sizes.withColumn("source_no", source_no).withColumns(
        {
            "weight": greatest(weight.cast("double"), lit(0.0)),
            "cap": col("source_size") * max_repeats,
        }
    )
    # Each row's candidate multiplier assumes that all sources that saturate earlier are capped.
    # The actual multiplier is the largest candidate.
    saturation_window = global_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "source_no"
    )
    capped_words = F.sum("cap").over(saturation_window) - col("cap")
    uncapped_weight = F.sum("weight").over(
        saturation_window.rowsBetween(0, Window.unboundedFollowing)
    )
    multiplier = try_divide(
        share * F.sum("source_size").over(global_window) - capped_words, uncapped_weight
    )
    uncapped_target = coalesce(F.max("multiple").over(global_window), lit(0.0)) * col(
        "weight"
    )
    return weighted.withColumn("multiple", multiplier).select(
        "source_no",
        "source",
        "source_size",
        least(uncapped_target, col("cap")).alias("target"),
    )


def _with_word_offsets(docs: DataFrame, n_docs: int) -> DataFrame:
    """Compute each document's word ``offset`` within its source, ordered by the random key.

    The running sum is computed within hash-prefix buckets and then across bucket totals, which
    spreads a large source over many tasks. The bucket count does not affect the order.
    """
    bucket_bits = max(_MIN_BUCKET_BITS, (n_docs // _ROWS_PER_BUCKET).bit_length())
    bucketed = docs.withColumn("bucket", shiftright("key.ticket", 64 - bucket_bits))

    def sum_preceding_sizes(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_keys = ["source_no", "bucket"]
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum("size").alias("size"))
    bucket_starts = bucket_totals.select(
        *bucket_keys, sum_preceding_sizes(["source_no"], "bucket").alias("start")
    )
    offset = (col("start") + sum_preceding_sizes(bucket_keys, "key")).alias("offset")
    return bucketed.join(bucket_starts, bucket_keys).select(
        "key", "source_no", "size", offset
    )


def _split_into_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Return one row per document, epoch (pass over its source) and block that it overlaps."""
    remaining_words = col("n_taken") - col("offset")
    last_epoch = floor(try_divide(remaining_words - 1, "source_size"))
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = least(doc_start + col("size"), col("n_taken"))
    blocks = sequence(
        floor(doc_start / block_words), floor((doc_end - 1) / block_words)
    )
    block_start = col("block") * block_words
    piece_start = greatest(doc_start, block_start)
    return (
        documents.filter((col("size") > 0) & (remaining_words > 0))
        .withColumn("epoch", explode(sequence(lit(0), last_epoch.cast("int"))))
        .withColumn("block", explode(blocks))
        .select(
            *("key", "source_no", "offset", "size", "epoch", "block"),
            (piece_start - block_start).cast("int").alias("block_offset"),
            (piece_start - doc_start).cast("int").alias("first_word"),
            (least(doc_end, block_start + block_words) - piece_start)
            .cast("int")
            .alias("n_words"),
        )
    )


def _assign_blocks_to_shards(
    sources: DataFrame, n_shards: int | None, seed: int
) -> DataFrame:
    """Assign a ``shard`` and ``position`` to every block of every source."""
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    n_shards = n_shards or max(_MIN_SHARDS, math.ceil(n_blocks / _BLOCKS_PER_SHARD))
    ranks = sequence("first", col("first") + col("count") - 1)
    block = permute_rank(col("rank"), col("quota"), xxhash64(lit(seed), "source_no"))
    sort_hash = xxhash64(lit(seed), "source_no", "block")
    shard_window = Window.partitionBy("shard").orderBy(sort_hash, "source_no", "block")
    return (
        _split_quotas(sources, n_blocks, n_shards, seed)
        .filter(col("count") > 0)
        .repartition("shard")
        .join(broadcast(sources), "source_no")
        .withColumn("rank", explode(ranks))
        .select("shard", "source_no", block.alias("block"))
        .withColumn("position", row_number().over(shard_window) - 1)
        .transform(materialize)
    )


def _split_quotas(
    sources: DataFrame, n_blocks: int, n_shards: int, seed: int
) -> DataFrame:
    """Return the ``first`` block rank and the block ``count`` for each shard and source.

    Each tree node covers the shard range [``low``, ``high``).
    """
    blocks_per_shard, remainder = divmod(n_blocks, n_shards)

    def count_blocks_before(shard: Column) -> Column:
        return shard * blocks_per_shard + least(shard, lit(remainder))

    low, high, counts, first_ranks, left_counts = map(
        col, ("low", "high", "counts", "firsts", "left")
    )
    middle = shiftright(low + high + 1, 1)
    left_sample = multivariate_hypergeometric(
        counts,
        count_blocks_before(middle) - count_blocks_before(low),
        xxhash64(lit(seed), low, high),
    )
    children = array(
        make_struct(low=low, high=middle, counts=left_counts, firsts=first_ranks),
        make_struct(
            low=middle,
            high=high,
            counts=zip_with(
                counts, left_counts, lambda count, left_count: count - left_count
            ),
            firsts=zip_with(
                first_ranks, left_counts, lambda rank, left_count: rank + left_count
            ),
        ),
    )
    quotas = array_sort(collect_list(struct("source_no", "quota")))["quota"]
    nodes = sources.agg(quotas.alias("counts")).select(
        lit(0).cast("long").alias("low"),
        lit(n_shards).cast("long").alias("high"),
        counts,
        array_repeat(lit(0).cast("long"), size(counts)).alias("firsts"),
    )
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = (
            nodes.withColumn("left", left_sample)
            .select(inline(children))
            .filter(low < high)
        )
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(2 ** min(level, 12), "low")
    leaves = nodes.select(
        low, first_ranks, posexplode(counts).alias("source_no", "count")
    )
    first_rank = get(first_ranks, "source_no").alias("first")
    return leaves.select(low.alias("shard"), "source_no", first_rank, "count")
