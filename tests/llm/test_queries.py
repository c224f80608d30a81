"""Tests for the built-in corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size, split, trim

import corpus_pipeline
from labscreen.llm import queries, queries_sql
from labscreen.llm.identifiers import find_identifiers
from labscreen.operators.columns import create_literal_df
from labscreen.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text, table
from tests.support.compare import assert_matches_sql, assert_rows, rows_of, run_sql

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def write_data_folder(spark, data_dir, **tables):
    for name, schema in SCHEMAS.items():
        create_literal_df(spark, tables.get(name, []), schema).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_substring_dedup_matches_sql(spark, sample_dir):
    result_df = queries.substring_dedup(spark, sample_dir).drop("longest_repeat")
    assert_matches_sql(result_df, queries_sql.SUBSTRING_DEDUP_SQL, sample_dir)


def test_exact_dedup_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.exact_dedup(spark, sample_dir), queries_sql.EXACT_DEDUP_SQL, sample_dir
    )


def test_warc_round_trip_matches_sql(spark, sample_dir):
    result_df = queries.warc_round_trip(spark, sample_dir)
    assert_matches_sql(result_df, queries_sql.ARCHIVED_PAGES_SQL, sample_dir)


def test_documents_containing_benchmark_items_are_contaminated(spark, sample_dir):
    expected_sql = "SELECT doc_id FROM documents d SEMI JOIN benchmark b ON contains(d.text, b.text)"
    result_df = (
        queries.decontamination(spark, sample_dir)
        .filter("contaminated")
        .select("doc_id")
    )
    assert_matches_sql(result_df, expected_sql, sample_dir)


def test_licence_scan_identifies_exactly_the_documents_with_notices(spark, sample_dir):
    expected_sql = "SELECT doc_id FROM documents WHERE regexp_matches(text, 'License|rights reserved')"
    results = (
        queries.licence_scan(spark, sample_dir).filter(size("licences") > 0).collect()
    )
    assert_rows(
        [(row.doc_id,) for row in results], run_sql(expected_sql, sample_dir)[1]
    )
    assert not any("unknown" in row.licences for row in results)


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = dict(run_sql("SELECT doc_id, lang FROM documents", sample_dir)[1])
    results = queries.language_id(spark, sample_dir).filter("held_out").collect()
    assert 0.15 < len(results) / len(labels) < 0.25
    assert sum(row.lang_pred == labels[row.doc_id] for row in results) > 0.98 * len(
        results
    )


def test_personal_data_lists_identifiers_before_terms(spark, sample_dir):
    texts = dict(run_sql("SELECT doc_id, text FROM documents", sample_dir)[1])
    results = queries.personal_data(spark, sample_dir).collect()
    assert len(results) == len(texts) and any(
        "generalised" in row.spans for row in results
    )
    for row in results:
        spans = [
            ":".join(map(str, span)) for span in find_identifiers(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert row.spans.startswith(",".join(spans)) and bool(row.spans) == bool(spans)


@pytest.mark.parametrize(
    "query",
    [
        queries.substring_dedup,
        queries.licence_scan,
        queries.decontamination,
        queries.exact_dedup,
        queries.simhash_dedup,
        queries.source_mix,
        queries.personal_data,
        queries.warc_round_trip,
        queries.language_id,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_data_folder(spark, tmp_path)).collect() == []


def test_each_stage_drops_expected_rows_and_preserves_schema(cluster, tmp_path):
    item = generate_text("item", 20)
    long_text = generate_text("long", 5000)
    clean_rows = [
        (n, generate_text(n, 80, lang), lang, lang, 0)
        for n, lang in enumerate(["en", "de"] * 6)
    ]
    clean_rows += [
        (20, long_text, None, None, None),
        (None, generate_text("nameless", 40), "en", "en", 0),
    ]
    dropped_by_stage = {
        "language_id": [
            (30, None, "en", "en", 0),
            (31, "", None, "de", 0),
            (32, "1", "en", "", 0),
        ],
        "exact_dedup": [
            clean_rows[0],
            (40, clean_rows[1][1].replace(" ", "", 1), "de", "de", 0),
        ],
        "near_dedup": [(50, f"{long_text} the", "en", "en", 0)],
        "decontamination": [(60, f"{generate_text(60, 50)} {item}", "en", "en", 0)],
    }
    data_dir = write_data_folder(cluster, tmp_path, benchmark=[(1, item)])
    rows = clean_rows + [
        row for stage_rows in dropped_by_stage.values() for row in stage_rows
    ]
    docs_df = input_df = table(cluster, rows, DOCUMENTS_SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(cluster, docs_df, data_dir))
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert docs_df.dtypes == input_df.dtypes
        assert_rows([row[:5] for row in rows_of(docs_df)], rows)

    mixed_df = corpus_pipeline.STAGES[-1][1](cluster, docs_df, data_dir)
    word_counts_df = mixed_df.groupBy("source").agg(
        F.sum(size(split(trim("text"), " ")))
    )
    assert_rows(word_counts_df, [("de", 1110), ("en", 1560), (None, 3330)])
