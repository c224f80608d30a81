"""Tests for source mixing: target sizes, quotas and sampling."""

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, raise_error, std

from labscreen.llm.mixing import cycling_weights, fixed_weights, plan_mix
from labscreen.llm.sampling import (
    hypergeometric,
    multivariate_hypergeometric,
    permute_rank,
)
from tests.llm.corpus import generate_text, table
from tests.support.compare import assert_rows, rows_of
from tests.support.sessions import physical_plan

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
ROWS = [
    *((n, generate_text(n, 20 + n), "B") for n in range(60)),
    *((n, f" {generate_text(n, 30)}\n", "a") for n in range(100, 125)),
    *(
        (200, generate_text(1, 10), "é"),
        (200, generate_text(1, 10), "é"),
        (None, generate_text(2, 5), "é"),
    ),
    *((300, generate_text(3, 900), None), (301, None, None), (302, " ", "😀")),
]


def redistribute_capped_shares(sizes, weights):
    """Cap each source at three times its size, redistributing the excess until all shares fit."""
    capped = {}
    while True:
        remaining, uncapped = (
            sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            s: remaining * weights[s] / sum(weights[other] for other in uncapped)
            for s in uncapped
        }
        if not (
            newly_capped := {
                s: 3.0 * sizes[s] for s in uncapped if shares[s] > 3 * sizes[s]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_sources_meet_targets_and_documents_repeat_evenly(cluster):
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    targets = redistribute_capped_shares(
        sizes, {"B": 1, "a": 2, "é": 3, "😀": 1, None: 2}
    )
    allocation_df = plan_mix(
        table(cluster, ROWS, SOURCE_DOCUMENTS_SCHEMA), cycling_weights([1, 2, 3])
    ).taken()
    results = allocation_df.collect()

    assert len(results) == len(ROWS) and "Python" not in physical_plan(allocation_df)
    for source, target in targets.items():
        source_rows = [row for row in results if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        for row in source_rows:
            epochs = target / (sizes[source] or 1)
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert (
                math.floor(epochs) * row.size
                <= row.taken
                <= math.ceil(epochs) * row.size
            )


def test_shards_are_balanced_and_contain_each_block_once_for_any_partitioning(
    spark, cluster
):
    def mix_documents(docs_df, seed=0):
        mix = plan_mix(
            docs_df, cycling_weights([1, 2, 3]), block_words=16, n_shards=5, seed=seed
        )
        return mix.texts(docs_df)

    segments = mix_documents(table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA)).collect()
    assert_rows(
        mix_documents(table(cluster, ROWS[::-1], SOURCE_DOCUMENTS_SCHEMA).coalesce(1)),
        segments,
    )
    assert set(
        rows_of(mix_documents(table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA), seed=1))
    ) != set(map(tuple, segments))

    blocks = defaultdict(list)
    epoch_texts = defaultdict(str)
    for segment in sorted(segments, key=lambda segment: segment.first_word):
        assert len(segment.text.split()) == segment.n_words
        blocks[segment.shard, segment.position].append(segment)
        epoch_texts[segment.doc_id, segment.epoch] += segment.text
    blocks_per_shard = Counter(shard for shard, _ in blocks)
    assert set(blocks) == {
        (shard, pos) for shard in range(5) for pos in range(blocks_per_shard[shard])
    }
    assert max(blocks_per_shard.values()) - min(blocks_per_shard.values()) <= 1
    assert all(
        len({segment.source for segment in block}) == 1 for block in blocks.values()
    )
    partial_block_sources = [
        block[0].source
        for block in blocks.values()
        if sum(s.n_words for s in block) != 16
    ]
    assert len(partial_block_sources) == len(set(partial_block_sources))
    originals = {doc_id: text for doc_id, text, _ in ROWS} | {
        200: generate_text(1, 10) * 2
    }
    assert all(
        originals[doc_id].startswith(text) for (doc_id, _), text in epoch_texts.items()
    )


def test_joining_texts_to_segments_shuffles_each_side_once(cluster):
    docs_df = table(cluster, ROWS, SOURCE_DOCUMENTS_SCHEMA)
    plan = physical_plan(plan_mix(docs_df, lit(1)).texts(docs_df))
    assert len(re.findall(r"Exchange hashpartitioning\((cast\()?key", plan)) == 2


def test_fixed_weights_with_downsampling_and_many_shards(spark):
    docs_df = table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA)
    mix = plan_mix(
        docs_df,
        fixed_weights({"B": 3, None: 1}),
        share=0.5,
        block_words=4,
        n_shards=130,
    )
    target_words = sum(len((text or "").split()) for _, text, _ in ROWS) / 2
    words_by_source = dict(rows_of(mix.taken().groupBy("source").agg(F.sum("taken"))))
    assert words_by_source == {
        "B": round(0.75 * target_words),
        None: round(0.25 * target_words),
        "a": 0,
        "é": 0,
        "😀": 0,
    }
    assert mix.pieces.select("shard").distinct().count() == 130
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(docs_df, lit(1), max_sources=4)


def test_rejects_too_many_sources_before_evaluating_weights(spark):
    with pytest.raises(ValueError, match="max_sources"):
        plan_mix(
            table(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA),
            raise_error("weighed"),
            max_sources=4,
        )


def test_splits_follow_multivariate_hypergeometric_distribution(spark):
    counts, trials = [5, 0, 3, 2], 20_000
    split = multivariate_hypergeometric(
        lit(counts).cast("array<long>"), lit(4), col("id")
    )
    for sample, n in spark.range(trials).groupBy(split).count().collect():
        probability = math.prod(map(math.comb, counts, sample)) / math.comb(10, 4)
        assert sum(sample) == 4 and abs(n - trials * probability) < 4 * math.sqrt(
            trials * probability
        )


def test_hypergeometric_mean_and_stddev_for_large_population(spark):
    successes = 4 * 10**5
    population = 10**10
    draws = 5 * 10**9
    sample = hypergeometric(
        *(lit(n).cast("long") for n in (successes, population, draws)), col("id")
    )
    mean, stddev = (
        spark.range(300).select(sample.alias("n")).agg(avg("n"), std("n")).first()
    )
    expected_stddev = math.sqrt(successes / 4)
    assert abs(mean - successes / 2) < expected_stddev / 4 and stddev == pytest.approx(
        expected_stddev, rel=0.15
    )


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_ranks_are_permuted(spark, size):
    permuted_df = spark.range(size).select(permute_rank(col("id"), lit(size), lit(7)))
    positions = [pos for (pos,) in rows_of(permuted_df)]
    assert sorted(positions) == list(range(size))
    assert sum(pos == rank for rank, pos in enumerate(positions)) < 6
