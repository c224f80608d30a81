"""Predefined corpus queries that run each operator with default settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from labscreen.llm.decontamination import build_contamination_report
from labscreen.llm.exact_dedup import find_exact_duplicates
from labscreen.llm.frames import WHITESPACE_CHARS
from labscreen.llm.identifiers import IDENTIFIER_KINDS
from labscreen.llm.language_id import identify_languages, train_language_model
from labscreen.llm.licence_classifier import train_classifier
from labscreen.llm.licences import sample_background_paragraphs, scan_licences
from labscreen.llm.mixing import cycling_weights, plan_mix
from labscreen.llm.pii import sanitise
from labscreen.llm.simhash import find_near_duplicates
from labscreen.llm.substring_dedup import remove_duplicate_substrings
from labscreen.llm.warc import WarcArchive
from labscreen.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier passage and hash the remaining text."""
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace("text", f"[{WHITESPACE_CHARS}]+", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families mentioned in each document, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_classifier(sample_background_paragraphs(docs)))


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the document retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document, with source weights cycling through 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).taken()


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all of its redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive and read back each page's record metadata."""
    archive = WarcArchive(spark, scratch_folder(spark, "warc"))
    archive.write(read_table(spark, data_dir, "pages"))
    return archive.records().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% marked ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    fold = crc32(col("doc_id").cast("string")) % 5
    return identify_languages(
        docs, train_language_model(docs.filter(fold != 0))
    ).select(
        "doc_id",
        coalesce(fold == 0, lit(True)).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )
