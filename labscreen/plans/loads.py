"""Full, strict, incremental and correction loads for the staging and decoded tables."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, when

from labscreen import schemas
from labscreen.errors import RejectedCellError
from labscreen.functions.times import timestamp_literal
from labscreen.functions.verdicts import is_abnormal
from labscreen.jobs import publishing, staging
from labscreen.jobs.corrections import CorrectableTable, refresh_history
from labscreen.jobs.incremental_run import IncrementalScreening
from labscreen.operators import cleaning, columns
from labscreen.operators.groups import n_rows
from labscreen.operators.sizes import fits_broadcast
from labscreen.operators.skew import lookup_join
from labscreen.plans.context import Inputs, Workspace
from labscreen.sources.scratch import materialize

_log = logging.getLogger(__name__)


def stage_results(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the raw rows into typed results and overwrite the staging table.

    Rows with an invalid cell are quarantined unchanged, so a single typo does not block the daily
    load. Returns the staging table.
    """
    workspace = Workspace(spark, output)
    table = workspace.table("staged_results", schemas.STAGED_BY_ID)
    staging.stage_results(Inputs(spark, data_dir).raw, table, workspace.quarantine())
    return table.read()


def persist_decoded(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify the results of known tests and overwrite the decoded table.

    Includes normal results, which have a null verdict, and results for unknown patients.
    """
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, output).table("decoded_results", schemas.DECODED_BY_ID)
    publishing.persist_decoded(inputs.staged, inputs.catalog, table)
    return table.read()


def table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh a populated staging table, replacing its rows and preserving its schema."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    table = workspace.table("staged", schemas.STAGED)
    table.replace(inputs.prior_staged)
    staging.stage_results(inputs.raw, table, workspace.quarantine())
    return table.read()


def stage_results_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two all-or-nothing loads against a populated staging table.

    The first load includes all rows and fails if any cell is invalid. The second excludes files
    with invalid cells. Returns a snapshot of the table after each load, with a ``loaded`` flag.
    """
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark).table("staged", schemas.STAGED)
    table.replace(inputs.prior_staged)
    rejected_files_df = materialize(
        cleaning.get_rejected_rows(inputs.checked).select("source_file").distinct()
    )
    snapshots = []
    for load_no, raw_df in enumerate(
        [inputs.raw, lookup_join(inputs.raw, rejected_files_df, "source_file", "anti")]
    ):
        try:
            staging.stage_strictly(raw_df, table)
            loaded = True
        except RejectedCellError as error:
            _log.info("Load %d was refused: %s", load_no + 1, error)
            loaded = False
        status_cols = lit(load_no + 1).alias("load_no"), lit(loaded).alias("loaded")
        snapshots.append(table.read().select(*status_cols, "*"))
    return reduce(DataFrame.unionByName, snapshots)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deleted and inserted rows for two refreshes of populated staging and decoded tables.

    Operators monitor these counts. With unchanged input, the second run's two counts are equal.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark)
    staging_table = workspace.table("staged", schemas.STAGED)
    decoded_table = workspace.table("decoded", schemas.DECODED)
    staging_table.replace(inputs.prior_staged)
    publishing.persist_decoded(staging_table.read(), inputs.catalog, decoded_table)
    # Both runs have the same input and reject the same rows, so write the quarantine table once.
    workspace.quarantine().replace(cleaning.get_rejected_rows(inputs.checked))
    counts = []
    for run_no in (1, 2):
        load_stats = {
            "staged": staging_table.replace(inputs.staged),
            "decoded": publishing.persist_decoded(
                staging_table.read(), inputs.catalog, decoded_table
            ),
        }
        counts += [
            (run_no, name, stats.deleted, stats.inserted)
            for name, stats in load_stats.items()
        ]
    schema = "run_no int, target string, deleted long, inserted long"
    return columns.create_literal_df(spark, counts, schema)


def first_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five cleaned results, ordered by file and row, for a spot check."""
    staged_df = Inputs(spark, data_dir).staged.select(
        "row_id", *schemas.STAGED_BY_LOCATION.names
    )
    return columns.get_first_rows(staged_df, ["source_file", "sheet_row", "row_id"])


def stage_new_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    load_dates: tuple[str, ...] = ("2025-05-01", "2025-09-01"),
) -> DataFrame:
    """Load the staging table incrementally, appending only new files in each load.

    Loads the files received before each date, then all files, then all files again, which is a
    no-op. Returns the table with each row's ``load_no``.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output)
    table = workspace.table("staged_by_load", schemas.STAGED_BY_LOAD)
    quarantine_table = workspace.table("quarantine_by_load", schemas.REJECTED_ROWS)
    loaded_files_table = workspace.table("loaded_files", schemas.LOADED_FILES)
    with_arrival_df = _with_file_arrival(inputs.raw)
    batches = [
        with_arrival_df.filter(col("file_arrival") < timestamp_literal(cutoff))
        for cutoff in load_dates
    ]
    for raw_df in (*batches, inputs.raw, inputs.raw):
        staging.stage_new_files(raw_df, table, quarantine_table, loaded_files_table)
    return table.read()


def merge_corrections(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stage the results, then merge laboratory corrections as upserts and deletes.

    Returns the table with the ``correction_id`` applied to each row, if any.
    """
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output)
    table = CorrectableTable(spark, workspace.path("corrected_results"))
    staging.stage_results(inputs.raw, table, workspace.quarantine())
    table.merge(inputs.corrections)
    return table.read()


def result_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each result version with its validity period (SCD Type 2) for point-in-time queries."""
    inputs = Inputs(spark, data_dir)
    workspace = Workspace(spark, output)
    history_table = workspace.table("result_history", schemas.RESULT_HISTORY)
    invalid_table = workspace.table("invalid_corrections", schemas.INVALID_CORRECTIONS)
    refresh_history(
        inputs.raw,
        inputs.corrections,
        history_table,
        workspace.quarantine(),
        invalid_table,
    )
    return history_table.read()


def screening_run_incremental(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: tuple[str, ...] = ("2025-11-01", "2025-12-01"),
) -> DataFrame:
    """Update the report incrementally, processing only new results and corrections in each run.

    Runs on the data received before each date, then on all data. Returns a snapshot of the stored
    report for each ``run_no``.
    """
    inputs = Inputs(spark, data_dir)
    job = IncrementalScreening(spark, Workspace(spark, output).path("incremental"))
    snapshots = []
    for run_no, cutoff in enumerate([*run_dates, None], start=1):
        raw_df, corrections_df = (
            df.filter(col(timestamp_col) < timestamp_literal(cutoff)) if cutoff else df
            for df, timestamp_col in (
                (inputs.raw, "received_at"),
                (inputs.corrections, "issued_at"),
            )
        )
        job.run(raw_df, corrections_df, inputs.catalog, inputs.patients)
        snapshots.append(job.lines.read().select(lit(run_no).alias("run_no"), "*"))
    return reduce(DataFrame.unionByName, snapshots)


def decoded_by_month(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load_from: str = "2025-10-01",
) -> DataFrame:
    """Partition decoded results by sample month, so late rows affect only their own partitions.

    Runs two loads, split by arrival time, then reruns the second. Returns each month's counts and
    the last load that added rows to it.
    """
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark, output).path("decoded_by_month")
    in_second_load = col("received_at") >= timestamp_literal(second_load_from)
    for load_filter in (~in_second_load, in_second_load, in_second_load):
        publishing.add_to_months(inputs.decoded.filter(load_filter), path)
    return (
        publishing.read_months(spark, path)
        .groupBy("sample_month")
        .agg(
            n_rows(),
            count_if(is_abnormal()).alias("n_abnormal"),
            count_distinct("pat_code").alias("n_patients"),
            F.max(when(in_second_load, 2).otherwise(1)).alias("last_load"),
        )
    )


def _with_file_arrival(raw_df: DataFrame) -> DataFrame:
    """Add ``file_arrival``, the earliest ``received_at`` in each row's source file."""
    file_arrival = F.min("received_at").alias("file_arrival")
    arrivals_df = materialize(raw_df.groupBy("source_file").agg(file_arrival))
    with_arrival_df = lookup_join(raw_df, arrivals_df, "source_file")
    return (
        with_arrival_df if fits_broadcast(arrivals_df) else materialize(with_arrival_df)
    )
