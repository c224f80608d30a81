"""Near-duplicate detection using connected components of similar SimHash fingerprints.

A-Z are lower-cased and the text is split on ASCII whitespace. Every shingle, including repeats, is
joined with spaces and hashed with XXH64 (seed 42). A fingerprint bit is set if it is set in more
than half of the hashes. A text shorter than a shingle is treated as one shingle. Null or blank text
has fingerprint zero, which is matched like any other fingerprint.

Documents are deduplicated by fingerprint before the search, so a large group of duplicates costs no
more than one document, and edges are never expanded to document pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from labscreen.llm.arrays import split_batches
from labscreen.llm.frames import (
    doc_id,
    select_id_and_text,
    text_or_empty,
    row_as_struct,
)
from labscreen.llm.pigeonhole import (
    FINGERPRINT_BITS,
    MAX_BUCKET_SIZE,
    to_bit_matrix,
    find_connecting_edges,
)
from labscreen.operators.components import connected_components
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import materialize, materialize_with_count

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_ROW_KEY = ["doc_id", "text_hash"]
_FINGERPRINTS_DDL = "doc_id long, text_hash long, fingerprint long"
# The largest batch that cannot overflow the uint16 per-bit counters.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the component's min id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Ids never
    create edges, so dissimilar texts that share an id stay separate. A row with a null id creates
    no edges: it gets the component of the documents with the same fingerprint, or null if there
    are none.
    """
    fingerprints, components = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, max_bucket_size
    )
    joined = lookup_join(
        fingerprints.drop("text_hash"), components, "fingerprint", "left"
    )
    return joined.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id.

    Ties between near-duplicates with the same id are broken deterministically by text hash.
    """
    _, components = _cluster_by_fingerprint(
        docs, shingle_words, max_distance, MAX_BUCKET_SIZE
    )
    representatives = materialize(components.select("first.*").distinct())
    row_number = F.row_number().over(Window.partitionBy(*_ROW_KEY).orderBy("row.text"))
    return (
        docs.select(row_as_struct(docs), doc_id(), _text_hash())
        .join(representatives, _ROW_KEY, "semi")
        .withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("row.*")
        .union(docs.filter(isnull("doc_id")))
    )


def _cluster_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, max_bucket_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return materialized tables of each row's fingerprint and each fingerprint's component.

    A component is represented by ``first``, its smallest row key.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            "A shingle has at least one word, and a distance is 0 to 63 bits"
        )
    texts = select_id_and_text(docs).select("*", _text_hash())
    fingerprints = materialize(
        texts.mapInArrow(
            partial(_compute_fingerprints, shingle_words), _FINGERPRINTS_DDL
        )
    )
    points, n_points = materialize_with_count(
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min(struct(*_ROW_KEY)).alias("first"))
    )
    nodes = points.select("fingerprint", col("fingerprint").alias("node"))
    roots = connected_components(
        find_connecting_edges(nodes, n_points, max_distance, max_bucket_size)
    )
    connected = materialize(
        points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    representatives = connected.groupBy("root").agg(F.min("first").alias("first"))
    assignments = lookup_join(
        connected.drop("first"), representatives, "root", bounded_by=connected
    ).drop("root")
    return fingerprints, materialize(
        points.join(connected, "fingerprint", "anti").unionByName(assignments)
    )


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches):
        texts = chunk["text"].cast(pa.binary()).to_pylist()
        bits = np.array([_compute_simhash_bits(text, shingle_words) for text in texts])
        fingerprints = np.packbits(bits, bitorder="little").view(np.int64)
        yield chunk.select(_ROW_KEY).append_column(
            "fingerprint", pa.array(fingerprints)
        )


def _compute_simhash_bits(text: bytes, shingle_words: int) -> np.ndarray:
    # bytes.lower() and bytes.split() only handle ASCII letters and whitespace.
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(
        hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
    ):
        bit_counts += to_bit_matrix(hash_batch).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hash_batch)
    return 2 * bit_counts > n_shingles
