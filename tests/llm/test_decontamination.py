"""Test benchmark overlap detection against a brute-force search of every alignment."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import to_json, xxhash64

from labscreen.llm import decontamination
from labscreen.llm.decontamination import build_contamination_report, drop_contaminated
from labscreen.llm.spaced_seeds import OverlapRule, SeedBloomFilter, SeedIndex
from tests.llm.corpus import generate_text, table, texts
from tests.support.compare import assert_rows
from tests.support.sessions import physical_plan

ITEMS_SCHEMA = "item_id long, text string"


def find_overlapping_words(doc_words, item_words):
    covered = set()
    for shift in range(-len(item_words), len(doc_words)):
        aligned = dict(enumerate(item_words, start=shift))
        matches = [
            pos for pos, word in enumerate(doc_words) if word == aligned.get(pos)
        ]
        for start in matches:
            window_matches = [pos for pos in matches if start <= pos < start + 13]
            if len(item_words) >= 7 and len(window_matches) >= min(11, len(item_words)):
                covered.update(range(start, window_matches[-1] + 1))
    return covered


def test_tolerates_any_two_substitutions_but_not_three(spark):
    item = generate_text("item", 13).split()
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (
            doc_id,
            " ".join(
                "other" if pos in positions else word for pos, word in enumerate(item)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    report_df = build_contamination_report(
        texts(spark, rows), table(spark, [(1, " ".join(item))], ITEMS_SCHEMA)
    )
    expected = [
        (doc_id, len(positions) == 2) for doc_id, positions in enumerate(substitutions)
    ]
    assert_rows(report_df.select("doc_id", "contaminated"), expected)


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_spans_cover_exactly_the_overlapping_words(spark, block_bytes):
    rng = random.Random(3)
    items = [
        generate_text(n, size).split()
        for n, size in enumerate([5, 7, 9, 12, 14, 30, 45])
    ]
    rows = []
    for doc_id in range(120):
        excerpt = rng.choice(items)[rng.choice([0, 0, 1, 4]) :]
        excerpt = [word if rng.random() > 0.1 else "x" for word in excerpt]
        rows.append(
            (doc_id, " ".join([*generate_text(-doc_id, doc_id % 4).split(), *excerpt]))
        )
    expected = {
        (doc_id, pos)
        for doc_id, text in rows
        for item in items
        for pos in find_overlapping_words(text.split(), item)
    }
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    report_df = build_contamination_report(
        texts(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    actual = {
        (row.doc_id, pos)
        for row in report_df.selectExpr("doc_id", "inline(overlaps)").collect()
        for pos, word in enumerate(re.finditer(r"\w+", rows[row.doc_id][1]))
        if row.start <= word.start() < row.end
    }
    assert actual == expected and expected
    clean_df = drop_contaminated(
        texts(spark, rows), benchmark_df, block_bytes=block_bytes
    )
    assert_rows(
        clean_df.select("doc_id"),
        zip(set(range(120)) - {doc_id for doc_id, _ in expected}),
    )


def test_handles_casing_punctuation_and_edge_case_rows(cluster):
    item = generate_text("item", 15, "de")
    long_text = generate_text("long", 300_000)
    reformatted_item = (
        "«" + ",\n".join(item.split()).replace("ü", "Ü").replace("k", "K") + "»"
    )
    benchmark_df = table(
        cluster, [(9, item), (4, item), (None, None), (5, ""), (6, "the")], ITEMS_SCHEMA
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "the"),
        (3, "the"),
        (None, "clean"),
        (7, "same id"),
    ]
    docs_df = texts(
        cluster,
        [*clean_rows, (None, item), (7, reformatted_item), (8, f"{long_text} {item}")],
    )

    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and "Join" not in physical_plan(clean_df)
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)
    report_rows = build_contamination_report(docs_df, benchmark_df).collect()
    (span,) = next(row.overlaps for row in report_rows if row.doc_id == 8)
    assert len(report_rows) == 9 and span == (
        len(long_text) + 1,
        len(long_text) + 1 + len(item),
        15,
        4,
    )
    assert drop_contaminated(docs_df, table(cluster, [], ITEMS_SCHEMA)).count() == 9


def test_multi_block_report_matches_single_block_report(cluster, monkeypatch):
    monkeypatch.setattr(decontamination, "_SLICE_BYTES", 20_000)
    words = generate_text("story", 200).split()
    # Use overlapping, adjacent and disjoint items to exercise span merging across blocks.
    item_ranges = [
        (0, 30),
        (10, 25),
        (20, 50),
        (50, 70),
        (71, 90),
        (71, 95),
        (120, 200),
    ]
    items = [
        (9 - n, " ".join(words[start:end]))
        for n, (start, end) in enumerate(item_ranges)
    ]
    benchmark_df = table(
        cluster,
        [*items, (None, generate_text("nameless", 20)), (1, None), (2, "")],
        ITEMS_SCHEMA,
    )
    rows = [(n, " ".join(words[n : n + 90])) for n in range(150)]
    rows += [(200 + n % 50, " ".join(words)) for n in range(100)]
    rows += [
        (None, items[0][1]),
        (None, None),
        (1, ""),
        (2, generate_text("nameless", 30)),
    ]
    docs_df = texts(
        cluster, [*rows, (3, f"{generate_text('long', 20_000)} {items[2][1]}")]
    )

    def report(df, **kwargs):
        report_df = build_contamination_report(df, benchmark_df, **kwargs)
        return report_df.withColumn("overlaps", to_json("overlaps"))

    assert_rows(report(docs_df, block_bytes=100), map(tuple, report(docs_df).collect()))
    assert report(texts(cluster, []), block_bytes=100).collect() == []


@pytest.mark.parametrize("seed", range(10))
def test_frequent_seed_search_matches_pairwise_comparison(seed):
    rng = random.Random(seed)
    passage = generate_text("shared", 40).split()

    def generate_variants(count):
        for _ in range(count):
            excerpt = passage[rng.randrange(30) :][: rng.randrange(25)]
            yield " ".join(
                word if rng.random() > 0.2 else rng.choice("xy") for word in excerpt
            )

    items = pa.table({"item_id": range(60), "text": list(generate_variants(60))})
    docs = pa.array(generate_variants(400))
    all_frequent, some_frequent, none_frequent = (
        SeedIndex(items, OverlapRule(), threshold).search(docs).to_pylist()
        for threshold in (0, 2, len(items))
    )
    assert all_frequent == some_frequent == none_frequent and any(none_frequent)


def test_template_shared_by_all_items_and_docs_avoids_pairwise_comparison():
    template = generate_text("template", 9)
    item_ids = range(20_000)
    questions = [f"{template} a{n} b{n} c{n}" for n in item_ids]
    index = SeedIndex(pa.table({"item_id": item_ids, "text": questions}), OverlapRule())
    overlaps = index.search(pa.array([*questions, template])).to_pylist()
    assert [span["item_id"] for (span,) in overlaps[:-1]] == list(
        item_ids
    ) and not overlaps[-1]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    seeds_df = spark.range(100_000).select("id", xxhash64("id").alias("seed"))
    bloom_filter = SeedBloomFilter(seeds_df.filter("id < 5000"), 5000)
    candidate_indices = bloom_filter.passing(seeds_df.toArrow()["seed"].to_numpy())
    assert (
        candidate_indices[:5000].tolist() == list(range(5000))
        and len(candidate_indices) < 5100
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss substitutions"):
        OverlapRule(masks=("#######",))
