"""Streaming ingestion into the staging and decoded tables."""

import time
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    concat,
    count_if,
    lit,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from labscreen import schemas
from labscreen.functions.times import UNDATED
from labscreen.jobs.corrections import CorrectableTable
from labscreen.jobs.staging import validate_workbooks
from labscreen.operators.cleaning import (
    get_accepted_rows,
    validate_results,
    is_rejected,
    get_rejected_rows,
)
from labscreen.operators.repeats import DEDUP_KEY, deduplicate_results, unseen_results
from labscreen.operators.screening import decode_results
from labscreen.operators.workbooks import get_loadable_rows, get_rejected_workbooks
from labscreen.sources.scratch import materialize, scratch_scope
from labscreen.sources.tables import ParquetTable
from labscreen.sources.xlsx_reader import stream_workbook_files, overlooked_workbooks
from labscreen.streaming.batches import MicroBatch, StreamSettings, for_each_batch
from labscreen.vocabulary import RESULT_SHEET, DEFAULT_VOCABULARY, Vocabulary


def stage_workbook_stream(
    spark: SparkSession,
    folder: str,
    staging: ParquetTable,
    refusals: ParquetTable,
    settings: StreamSettings,
    sheet: str = RESULT_SHEET,
    spelling: Vocabulary = DEFAULT_VOCABULARY,
    max_files_per_batch: int | None = None,
    sweep_every: timedelta = timedelta(hours=1),
) -> StreamingQuery:
    """Load each xlsx file arriving in a folder into the staging table, or reject the entire file.

    Each batch reads only its own files. Spark skips empty and hidden files, so the executors scan
    the folder for those at startup, and again whenever ``sweep_every`` has elapsed.
    """
    load_log = ParquetTable(spark, f"{refusals.path}/swept", schemas.LOADED_FILES)

    def load_skipped_files() -> float:
        # Write the load log last, so retrying an interrupted scan overwrites the same parts.
        listing = overlooked_workbooks(spark, folder)
        load_no = len(load_log.parts()) + 1
        files_df = listing.entries.withColumn(
            "source_file", concat(lit(listing.root), "name")
        )
        new_files_df = files_df.join(load_log.read(), "source_file", "anti")
        part = f"sweep-{load_no}"
        if not new_files_df.isEmpty():
            validated = validate_workbooks(
                replace(listing, entries=new_files_df).contents(), sheet, spelling
            )
            refusals.append(get_rejected_workbooks(validated), part)
            staging.append(get_loadable_rows(validated, refusals.read([part])), part)
            load_log.append(new_files_df.withColumn("load_no", lit(load_no)), part)
        return time.monotonic() + sweep_every.total_seconds()

    def process_batch(batch: MicroBatch) -> None:
        nonlocal next_scan_time
        validated = validate_workbooks(batch.rows, sheet, spelling)
        rejected_df = materialize(get_rejected_workbooks(validated))
        batch.store(refusals, rejected_df)
        batch.store(staging, get_loadable_rows(validated, rejected_df))
        if time.monotonic() >= next_scan_time:
            next_scan_time = load_skipped_files()

    with scratch_scope():
        next_scan_time = load_skipped_files()
    stream_df = stream_workbook_files(spark, folder, max_files_per_batch)
    return for_each_batch(stream_df, settings, process_batch)


def decode_result_stream(
    raw_df: DataFrame,
    catalog: DataFrame,
    decoded: ParquetTable,
    quarantine: ParquetTable,
    settings: StreamSettings,
    spelling: Vocabulary = DEFAULT_VOCABULARY,
) -> StreamingQuery:
    """Validate and decode a stream of sheet rows into the decoded table, quarantining invalid rows."""

    def process_batch(batch: MicroBatch) -> None:
        validated_df = validate_results(batch.rows, spelling)
        batch.store(quarantine, get_rejected_rows(validated_df))
        batch.store(decoded, decode_results(get_accepted_rows(validated_df), catalog))

    return for_each_batch(raw_df, settings, process_batch)


def stage_deduplicated_stream(
    raw_df: DataFrame,
    staging: ParquetTable,
    quarantine: ParquetTable,
    settings: StreamSettings,
    spelling: Vocabulary = DEFAULT_VOCABULARY,
) -> StreamingQuery:
    """Deduplicate and stage a stream of sheet rows, keeping the first arrival of each dated result.

    A file may be resent at any time, so no watermark could safely evict a result, and a state store
    would grow into a second copy of the table. Rows are deduplicated against the table instead. It
    is partitioned by sample date, and each batch reads only the files for its own dates.

    Each batch is read twice: for the quarantine write, which also observes its dates, and for staging.
    """
    sample_date = to_date("taken_at")
    is_accepted = ~is_rejected()
    sample_dates = (
        collect_set(when(is_accepted, sample_date)).cast("array<string>").alias("days")
    )
    n_accepted = count_if(is_accepted).alias("n_accepted")

    def process_batch(batch: MicroBatch) -> None:
        validated_df = validate_results(batch.rows, spelling)
        observation = Observation()
        batch.store(
            quarantine,
            get_rejected_rows(
                validated_df.observe(observation, sample_dates, n_accepted)
            ),
        )
        accepted_df = get_accepted_rows(validated_df).select(
            "row_id", *DEDUP_KEY, "received_at"
        )
        deduplicated_df = deduplicate_results(
            accepted_df, first_by=("received_at", "row_id")
        )
        existing_df = batch.earlier_rows(staging, observation.get["days"])
        new_df = unseen_results(
            deduplicated_df, existing_df, observation.get["n_accepted"]
        )
        batch.store(staging, new_df, coalesce(sample_date.cast("string"), lit(UNDATED)))

    return for_each_batch(raw_df, settings, process_batch)


def merge_correction_stream(
    corrections_df: DataFrame, staging: CorrectableTable, settings: StreamSettings
) -> StreamingQuery:
    """Merge each batch of corrections into the staging table. They may arrive in any order."""
    return for_each_batch(
        corrections_df, settings, lambda batch: staging.merge(batch.rows)
    )
