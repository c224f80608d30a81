"""Tests for substring deduplication, checked against a reference that compares words directly."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from labscreen.llm import substring_dedup
from labscreen.llm.substring_dedup import remove_duplicate_substrings
from tests.llm.corpus import generate_text, texts
from tests.support.compare import assert_rows


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_duplicate_windows(rows, window_size):
    """Return (doc_id, start) for each word window that duplicates an earlier one."""
    seen, duplicates = set(), []
    for doc_id, text in sorted(rows):
        words = split_words(text)
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicates.append((doc_id, start))
            seen.add(window)
    return duplicates


@pytest.mark.parametrize("window", [6, 20, 31])
def test_removes_exactly_the_words_in_duplicate_windows(cluster, window):
    rng = random.Random(window)
    shared_words = generate_text("shared", 70).split()
    rows = [(-5, None), (-4, ""), (-3, " \t\n"), (-2, "la " * 45), (-1, "a b 😀 " * 30)]
    for doc_id in rng.sample(range(2**40, 2**40 + 500), 60):
        start, prefix = rng.randrange(50), rng.choices(
            ["x", "X", "y"], k=rng.randrange(30)
        )
        words = (
            prefix
            + shared_words[start : start + rng.randrange(60)]
            + generate_text(doc_id, 3).split()
        )
        rows.append((doc_id, "".join(word + rng.choice(" \n\t\x0b") for word in words)))
    covered = {
        (d, start + k)
        for d, start in find_duplicate_windows(rows, window)
        for k in range(window)
    }
    longest_repeats = {
        d: window << k
        for k in range(5)
        for d, _ in find_duplicate_windows(rows, window << k)
    }

    results_by_id = {
        r.doc_id: r
        for r in remove_duplicate_substrings(texts(cluster, rows), window).collect()
    }

    assert len(results_by_id) == len(rows) and covered
    for doc_id, text in rows:
        row, words = results_by_id[doc_id], split_words(text)
        expected_words = [
            word for pos, word in enumerate(words) if (doc_id, pos) not in covered
        ]
        assert split_words(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(words) - len(expected_words),
        )
        assert row.longest_repeat == longest_repeats.get(doc_id, 0)
        removed_offsets = {
            pos for span in row.removed for pos in range(span.start, span.end)
        }
        assert row.text == "".join(
            c for pos, c in enumerate(text or "") if pos not in removed_offsets
        )


def test_handles_null_and_duplicate_ids_and_repeat_at_end_of_long_text(spark):
    passage = generate_text("passage", 25)
    long_text = " ".join(f"w{n}" for n in range(400_000))
    rows = [(1, passage), (1, passage), (None, passage), (2, f"{long_text} {passage}")]
    rows += [(3, passage), (3, "a b")]
    assert_rows(
        remove_duplicate_substrings(texts(spark, rows)).select(
            "doc_id", "n_words", "n_removed"
        ),
        [
            (1, 25, 0),
            (1, 25, 0),
            (None, 25, 0),
            (2, 400_025, 25),
            (3, 25, 25),
            (3, 2, 2),
        ],
    )


def test_frequent_window_does_not_skew_buckets():
    batch = pa.record_batch(
        {"doc_id": range(4000), "text": [generate_text("hot", 10)] * 4000}
    )
    (packets,) = substring_dedup._Level(10, 0, 10, n_buckets=16).from_texts([batch])
    sizes = Counter({row["bucket"]: len(row["packet"]) for row in packets.to_pylist()})
    assert len(sizes) == 16 and max(sizes.values()) < sizes.total() / 10


def test_oversized_bucket_flushes_duplicates_incrementally(monkeypatch):
    monkeypatch.setattr(substring_dedup, "_FULL_BUCKET", 5)
    level = substring_dedup._Level(10, 0, 10, n_buckets=1)
    ids = [*range(50, 100), *range(50)]
    input_batches = (
        pa.record_batch({"doc_id": [doc_id], "text": [generate_text("hot", 10)]})
        for doc_id in ids
    )
    output_batches = list(level.keep_repeated(level.from_texts(input_batches)))
    duplicate_runs, _ = level.to_runs(iter(output_batches))
    assert len(output_batches) == 10 and duplicate_runs["doc_id"].to_pylist() == list(
        range(1, 100)
    )


@pytest.mark.parametrize("n_buckets", [3, 60, 10**8])
def test_unpacked_windows_are_independent_of_bucket_count(n_buckets):
    def round_trip_windows(n_buckets):
        batch = pa.record_batch(
            {"doc_id": range(20), "text": [generate_text(n, 60) for n in range(20)]}
        )
        (packets,) = substring_dedup._Level(10, 0, 10, n_buckets).from_texts([batch])
        chunks = map(substring_dedup._unpack_windows, (packets[:1], packets[1:]))
        return sorted(window for chunk in chunks for window in chunk.tolist())

    assert round_trip_windows(n_buckets) == round_trip_windows(1)
    assert sorted(window[1:3] for window in round_trip_windows(1)) == list(
        product(range(20), range(51))
    )


def test_passes_partition_windows_evenly_and_keep_duplicates_together():
    batch = pa.record_batch(
        {"doc_id": range(40), "text": [generate_text(n % 20, 60) for n in range(40)]}
    )

    def collect_windows(**pass_options):
        (packets,) = substring_dedup._Level(10, 0, 10, 8, **pass_options).from_texts(
            [batch]
        )
        return substring_dedup._unpack_windows(packets)

    first_pass, second_pass = (
        collect_windows(pass_no=pass_no, n_passes=2) for pass_no in range(2)
    )
    assert sorted(first_pass.tolist() + second_pass.tolist()) == sorted(
        collect_windows().tolist()
    )
    assert set(first_pass["name"]).isdisjoint(second_pass["name"])
    assert 0.8 < len(first_pass) / len(second_pass) < 1.25
