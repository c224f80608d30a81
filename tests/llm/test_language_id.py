"""Tests for language identification, checking PPM code lengths against a bytewise reference."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from labscreen.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.corpus import SYLLABLES, generate_text, table, texts
from tests.support.compare import assert_rows
from tests.support.sessions import physical_plan

LABELLED_SCHEMA = "doc_id long, text string, lang string"
EXAMPLES = [
    (n, generate_text(n, 60, lang), lang) for n in range(8) for lang in SYLLABLES
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "xx"), (90, "", "yy"), (91, generate_text(0, 9), None)]
    return train_language_model(
        table(spark, EXAMPLES + invalid_rows, LABELLED_SCHEMA), order=3
    )


def compute_code_length(training_texts, text, order):
    def iter_byte_contexts(sample):
        data = b" " * order + sample.lower().encode()
        for pos in range(order, len(data)):
            yield [data[pos - depth : pos] for depth in range(order, -1, -1)], data[pos]

    tree, bits = defaultdict(Counter), 0.0
    for contexts, byte in (
        pair for example in training_texts for pair in iter_byte_contexts(example)
    ):
        for context in contexts:
            tree[context][byte] += 1
    for contexts, byte in iter_byte_contexts(text):
        excluded = set()
        for counts in (tree[context] for context in contexts if context in tree):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if byte in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    samples = [generate_text("new", 30, lang) for lang in SYLLABLES] + [
        "Q",
        "THE 漢字 keit ст!",
        "",
    ]
    bits, _ = model.code_lengths(samples)
    for column, lang in enumerate(model.trees):
        training_texts = [text for _, text, label in EXAMPLES if label == lang]
        assert bits[:, column] == pytest.approx(
            [compute_code_length(training_texts, s, 3) for s in samples]
        )


@pytest.mark.parametrize("context", [b"the", b"xth", b"zzz", b"   "])
def test_next_byte_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context, "big") << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].bits(ngrams)).sum() == pytest.approx(1)


def test_scores_full_text_and_marks_text_without_letters_undetermined(spark, model):
    mostly_german = f"{generate_text(1, 120_000)} {generate_text(1, 200_000, 'de')}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ..."),
        (None, generate_text("a", 2, "ru")),
        (5, mostly_german),
    ]
    result_df = identify_languages(
        texts(spark, rows + 2 * [(6, generate_text("b", 3).upper())]), model
    )
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score, 3)"),
        [
            (1, "und", 0.0),
            (2, "und", 0.0),
            (3, "und", 0.0),
            (None, "ru", 1.0),
            (5, "de", 1.0),
        ]
        + 2 * [(6, "en", 1.0)],
    )


def test_filter_rejects_unknown_scripts_and_scores_each_text_once(spark, model):
    docs_df = texts(
        spark,
        [
            (1, generate_text("a", 9)),
            (2, generate_text("b", 9, "de")),
            (3, "漢字文化圏"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and physical_plan(filtered_df).count("in_chunks(") == 1
    )
    assert_rows(filtered_df.select("doc_id"), [(1,), (2,)])
    assert_rows(filter_by_language(docs_df, model, ["de"]).select("doc_id"), [(2,)])


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        table(spark, [(1, "same", "b"), (2, "same", "a")], LABELLED_SCHEMA)
    )
    result_df = identify_languages(texts(spark, [(1, "same")]), tied_model)
    assert_rows(result_df.select("lang_pred", "score"), [("a", 0.5)])


def test_model_without_labels_predicts_undetermined_and_keeps_prose(spark):
    docs_df = table(spark, [(1, "words", None), (2, "123", None)], LABELLED_SCHEMA)
    empty_model = train_language_model(docs_df)
    assert_rows(
        identify_languages(docs_df, empty_model).select("lang_pred"),
        [("und",), ("und",)],
    )
    assert_rows(filter_by_language(docs_df, empty_model).select("doc_id"), [(1,)])


def test_training_respects_size_limits(spark):
    samples = [chr(ord("一") + n) * (50 + n) for n in range(1000)]
    training_df = table(
        spark, [(n, sample, "x") for n, sample in enumerate(samples)], LABELLED_SCHEMA
    )
    for limit in ({"documents_per_language": 100}, {"max_grams": 300}):
        bits, _ = train_language_model(training_df, order=3, **limit).code_lengths(
            samples
        )
        assert 0 < (bits < 50).sum() < 130
    with pytest.raises(ValueError, match="max_languages"):
        train_language_model(table(spark, EXAMPLES, LABELLED_SCHEMA), max_languages=2)
