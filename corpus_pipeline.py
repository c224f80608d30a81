"""From raw documents to a training mix, in five stages.

Each stage is materialized as Parquet in the shared scratch directory, so losing an executor
recomputes at most one stage. The first four stages only filter rows and leave columns unchanged.
Every stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from labscreen.llm.decontamination import drop_contaminated
from labscreen.llm.exact_dedup import drop_exact_duplicates
from labscreen.llm.language_id import filter_by_language, train_language_model
from labscreen.llm.mixing import cycling_weights, plan_mix
from labscreen.llm.queries import SOURCE_WEIGHTS, read_table
from labscreen.llm.simhash import drop_near_duplicates
from labscreen.session import build_session
from labscreen.sources.scratch import materialize, scratch_scope


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language."""
    return filter_by_language(docs, train_language_model(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per cluster. Rows with a null id are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the mix as document chunks in shuffled shards. Null counts as its own source."""
    return plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).texts(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    options = parser.parse_args()
    with scratch_scope():
        run(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
