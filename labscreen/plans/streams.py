"""Streaming jobs that replay the stored tables in arrival order.

Each job stops after every delivery and restarts from its checkpoint for the next one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from labscreen import schemas
from labscreen.jobs.corrections import CorrectableTable
from labscreen.jobs.staging import stage_results
from labscreen.operators.cleaning import clean_results
from labscreen.operators.screening import decode_results
from labscreen.plans.context import Inputs, Workspace
from labscreen.sources.archive import with_workbook_id
from labscreen.streaming import event_time, loading
from labscreen.streaming.batches import StreamSettings
from labscreen.streaming.replay import TableReplayer
from labscreen.streaming.report import report_result_stream


def stream_stage_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load workbooks into the staging table as they arrive in an input directory."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    input_dir = replayer.of_workbooks(data.workbooks)
    table = workspace.table("staged", schemas.STAGED_BY_LOCATION)
    rejects = workspace.refusals()
    replayer.run(
        lambda: loading.stage_workbook_stream(
            spark, input_dir, table, rejects, settings
        )
    )
    return with_workbook_id(table.read())


def stream_decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the decoded table incrementally in micro-batches instead of by a full refresh."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    raw_df = replayer.of_rows(data.raw)
    catalog_df = data.catalog
    table = workspace.table("decoded", schemas.DECODED_BY_ID)
    quarantine = workspace.quarantine()
    replayer.run(
        lambda: loading.decode_result_stream(
            raw_df, catalog_df, table, quarantine, settings
        )
    )
    return table.read()


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage results, deduplicating those with a sample timestamp by keeping the first arrival."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    raw_df = replayer.of_rows(data.raw)
    table = workspace.table("staged", schemas.STAGED_DATED)
    replayer.run(
        lambda: loading.stage_deduplicated_stream(
            raw_df, table, workspace.quarantine(), settings
        )
    )
    return table.read()


def stream_merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge corrections into the staging table per micro-batch, including late and duplicate ones."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    table = CorrectableTable(spark, workspace.path("staged"))
    stage_results(data.raw, table, workspace.quarantine())
    corrections_df = replayer.of_rows(data.corrections, arrival=col("correction_id"))
    replayer.run(
        lambda: loading.merge_correction_stream(corrections_df, table, settings)
    )
    return table.read()


def stream_abnormal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each report row in the first micro-batch in which its patient qualifies."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    decoded_df = _build_decoded_stream(data, replayer)
    table = workspace.table("report", schemas.REPORT_BY_ID)
    # State has one row per patient, so match the patients table's partition count,
    # with at least one partition per core.
    num_partitions = max(
        data.patients.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    report_settings = replace(settings, partitions=num_partitions)
    replayer.run(
        lambda: report_result_stream(decoded_df, data.patients, table, report_settings)
    )
    return table.read()


def stream_daily_verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running verdict counts by sample date and test for rows at most a week late."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    decoded_df = _build_decoded_stream(data, replayer)
    table = workspace.table("counts", schemas.DAILY_COUNTS)
    replayer.run(
        lambda: event_time.count_daily_verdicts(
            decoded_df, table, workspace.untimely(), settings
        )
    )
    return table.read()


def stream_visit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each visit with multiple distinct abnormal tests."""
    data, workspace, replayer, settings = _prepare_stream(spark, data_dir)
    decoded_df = _build_decoded_stream(data, replayer)
    table = workspace.table("alerts", schemas.VISIT_ALERTS)
    replayer.run(
        lambda: event_time.alert_on_visits(
            decoded_df, table, workspace.untimely(), settings
        )
    )
    return table.read()


def _prepare_stream(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Workspace, TableReplayer, StreamSettings]:
    workspace = Workspace(spark)
    return (
        Inputs(spark, data_dir),
        workspace,
        TableReplayer(spark),
        StreamSettings(workspace.path("checkpoint")),
    )


def _build_decoded_stream(data: Inputs, replayer: TableReplayer) -> DataFrame:
    return decode_results(clean_results(replayer.of_rows(data.raw)), data.catalog)
