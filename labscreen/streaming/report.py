"""Streaming version of the abnormal results report. Patients are reported as soon as they qualify."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count_if, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery

from labscreen import schemas
from labscreen.operators.groups import n_rows
from labscreen.operators.screening import filter_abnormal
from labscreen.operators.skew import lookup_join
from labscreen.sources.scratch import cached, materialize
from labscreen.sources.tables import ParquetTable
from labscreen.streaming.batches import MicroBatch, StreamSettings, for_each_batch


def report_result_stream(
    decoded_df: DataFrame,
    patients_df: DataFrame,
    report: ParquetTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each report row exactly once, in the batch where it first qualifies.

    A patient's first abnormal result is buffered until a second arrives, with no timeout. The state
    is a count per patient, and pending results are stored in a separate table. Unlike a per-key
    stateful function, the count is partially aggregated within each task and the findings bypass
    the aggregation, so the rows of a pooled card (a hot key) stay distributed across all tasks.
    """
    pending = ParquetTable(
        decoded_df.sparkSession, f"{settings.checkpoint}/held", schemas.PENDING_FINDINGS
    )
    abnormal_df = filter_abnormal(decoded_df).select(*schemas.PENDING_FINDINGS.names)
    running_counts_df = abnormal_df.groupBy("pat_code").agg(n_rows("n_so_far"))

    def process_batch(batch: MicroBatch) -> None:
        batch_df = materialize(batch.rows)
        is_finding = isnull("n_so_far")
        findings_df = batch_df.filter(is_finding).drop("n_so_far")
        running_count = F.max("n_so_far")
        finding = any_value(when(is_finding, struct(*findings_df.columns)), True)
        status_df = batch_df.groupBy("pat_code").agg(
            (running_count > 1).alias("qualifies"),
            (running_count - count_if(is_finding) == 1).alias("was_held"),
            finding.alias("finding"),
        )
        with cached(status_df):
            batch.store(pending, status_df.filter("NOT qualifies").select("finding.*"))
            released_df = batch.earlier_rows(pending).join(
                status_df.filter("was_held"), "pat_code", "semi"
            )
            contacts_df = patients_df.join(
                status_df.filter("qualifies"), "pat_code", "semi"
            )
            report_df = lookup_join(
                findings_df, contacts_df, "pat_code", bounded_by=patients_df
            )
            batch.store(
                report, report_df.unionByName(released_df.join(contacts_df, "pat_code"))
            )

    updates_df = abnormal_df.unionByName(running_counts_df, allowMissingColumns=True)
    return for_each_batch(updates_df, settings, process_batch, output_mode="update")
