"""Pairwise sums over co-occurring tests, computed without exploding each row into pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def compute_pair_sums(baskets: DataFrame) -> DataFrame:
    """Compute co-occurrence counts and sums of products for pairs with ``an_code_a <= an_code_b``.

    Each row has an array of distinct ``tests`` and an optional array of their ``values``.
    ``n_both`` counts rows with both tests, and ``product`` sums the products of their values.
    Each batch is pre-aggregated by matrix multiplication, so the catalog bounds the shuffle size.
    """
    schema = "an_code_a string, an_code_b string, n_both long, product double"
    return (
        baskets.mapInArrow(_compute_partial_pair_sums, schema)
        .filter(col("an_code_a") <= col("an_code_b"))
        .groupBy("an_code_a", "an_code_b")
        .agg(F.sum("n_both").alias("n_both"), F.sum("product").alias("product"))
    )


def _compute_partial_pair_sums(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tests = batch["tests"].flatten().dictionary_encode()
        coords = (
            pc.list_parent_indices(batch["tests"]).to_numpy(),
            tests.indices.to_numpy(),
        )
        matrix = np.zeros((len(batch), len(tests.dictionary)))
        matrix[coords] = 1
        counts = products = matrix.T @ matrix
        if "values" in batch.schema.names:
            matrix[coords] = batch["values"].flatten().to_numpy()
            products = matrix.T @ matrix
        indices_a, indices_b = counts.nonzero()
        yield pa.record_batch(
            {
                "an_code_a": tests.dictionary.take(indices_a),
                "an_code_b": tests.dictionary.take(indices_b),
                "n_both": counts[indices_a, indices_b].astype(np.int64),
                "product": products[indices_a, indices_b],
            }
        )
