"""Streaming aggregations that use the sample time as event time.

A row is *on time* if it was received within ``max_delay`` of its sample time. This depends only on
the row itself, so the outcome is independent of micro-batch boundaries. Late, undated and
future-dated rows go to a side output table.

Every row is either aggregated or sent to the side output, however late or out of order it arrives.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    greatest,
    lit,
    size,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from labscreen import schemas
from labscreen.functions.times import (
    epoch_micros,
    duration_micros,
    month_label,
    time_bucket_index,
)
from labscreen.functions.verdicts import is_abnormal, verdict_counts
from labscreen.operators.groups import n_rows
from labscreen.operators.quality import LATE_AFTER
from labscreen.operators.screening import MIN_ABNORMAL
from labscreen.sources.scratch import materialize
from labscreen.sources.tables import ParquetTable
from labscreen.streaming.batches import MicroBatch, StreamSettings, for_each_batch

VISIT_GAP = timedelta(hours=12)
MAX_OUT_OF_ORDER_DELAY = timedelta(days=1)

_MIN_TIMESTAMP = -(2**63)


def count_daily_verdicts(
    decoded_df: DataFrame,
    counts: ParquetTable,
    side_output: ParquetTable,
    settings: StreamSettings,
    max_delay: timedelta = LATE_AFTER,
) -> StreamingQuery:
    """Maintain verdict counts per sample date and test, regardless of arrival order.

    The counts table serves as the state: one row per day and test is small enough that no watermark
    is needed. Each batch rewrites the affected months and records its ID in the same commit, so a
    replayed batch is not counted twice.
    """
    group_keys = ["sample_date", "an_code"]
    month = month_label("sample_date")
    sums = [
        F.sum(name).alias(name)
        for name in schemas.DAILY_COUNTS.names
        if name not in group_keys
    ]

    def process_batch(batch: MicroBatch) -> None:
        if counts.properties().get("last_batch") == batch.part:
            return
        batch.store(side_output, batch.rows.filter(~_is_on_time(max_delay)))
        on_time_df = batch.rows.filter(_is_on_time(max_delay))
        by_day = on_time_df.withColumn("sample_date", to_date("taken_at")).groupBy(
            *group_keys
        )
        batch_counts_df = materialize(
            by_day.agg(n_rows("n_results"), *verdict_counts())
        )
        months = {
            name for (name,) in batch_counts_df.select(month).distinct().collect()
        }
        totals_df = (
            batch_counts_df.unionByName(counts.read(months))
            .groupBy(*group_keys)
            .agg(*sums)
        )
        counts.rewrite(months, totals_df, month, properties={"last_batch": batch.part})

    return for_each_batch(decoded_df, settings, process_batch)


def alert_on_visits(
    decoded_df: DataFrame,
    alerts: ParquetTable,
    side_output: ParquetTable,
    settings: StreamSettings,
    gap: timedelta = VISIT_GAP,
    max_delay: timedelta = LATE_AFTER,
    min_tests: int = MIN_ABNORMAL,
    max_disorder: timedelta = MAX_OUT_OF_ORDER_DELAY,
) -> StreamingQuery:
    """Maintain one alert per visit with at least ``min_tests`` abnormal tests.

    A visit is a sequence of a patient's results at most ``gap`` apart. Its alert is written
    immediately and updated until no on-time row can extend the visit. A session window would delay
    the alert for that week, and would sort all rows of a pooled card (a hot key) in one task.

    Visits stay open long enough to accept rows that arrive up to ``max_disorder`` out of
    ``received_at`` order. Rows so late that they might belong to a closed visit go to the side
    output.
    """
    state = ParquetTable(
        decoded_df.sparkSession, f"{settings.checkpoint}/visits", schemas.VISITS
    )
    is_open = col("is_open")
    n_tests = size("abnormal_tests")

    def process_batch(batch: MicroBatch) -> None:
        # The previous batch's state is retained in case this batch is replayed. It includes the
        # watermark: the earliest sample time that is still accepted.
        open_visits_df = (
            state.read([batch.previous_part]).filter(is_open).drop("is_open")
        )
        previous_watermark = state.properties().get(batch.previous_part, _MIN_TIMESTAMP)
        is_accepted = _is_on_time(max_delay) & (
            epoch_micros("taken_at") >= previous_watermark
        )
        batch.store(side_output, batch.rows.filter(~is_accepted))
        partial_visits_df = materialize(
            _aggregate_partial_visits(batch.rows.filter(is_accepted), gap)
        )
        candidate_watermark = epoch_micros("received_at") - duration_micros(
            max_delay + max_disorder
        )
        [watermark] = partial_visits_df.agg(
            greatest(F.max(candidate_watermark), lit(previous_watermark))
        ).first()

        visits_df = _merge_partial_visits(
            partial_visits_df.drop("received_at").unionByName(open_visits_df), gap
        )
        visits_df = visits_df.withColumn(
            "is_open", epoch_micros("ended_at") + duration_micros(gap) >= watermark
        )
        retained_df = visits_df.filter(is_open | (n_tests >= min_tests))
        watermarks = {batch.previous_part: previous_watermark, batch.part: watermark}
        state.rewrite(
            state.parts() - {batch.previous_part},
            retained_df,
            lit(batch.part),
            watermarks,
        )

        state_df = state.read([batch.part]).withColumn("n_abnormal_tests", n_tests)
        batch.store(alerts, state_df.filter(n_tests >= min_tests), provisional=is_open)

    return for_each_batch(decoded_df, settings, process_batch)


def _is_on_time(max_delay: timedelta) -> Column:
    taken_at = col("taken_at")
    return coalesce(
        col("received_at").between(taken_at, taken_at + max_delay), lit(False)
    )


def _aggregate_partial_visits(on_time_df: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate by patient and ``gap``-sized time bucket, as such results always share a visit."""
    partial_visits_df = on_time_df.groupBy(
        "pat_code", time_bucket_index("taken_at", gap).alias("slot")
    ).agg(
        F.min("taken_at").alias("started_at"),
        F.max("taken_at").alias("ended_at"),
        F.max("received_at").alias("received_at"),
        n_rows("n_results"),
        collect_set(when(is_abnormal(), col("an_code"))).alias("abnormal_tests"),
    )
    return partial_visits_df.drop("slot")


def _merge_partial_visits(partial_visits_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each patient's partial visits that overlap or are at most ``gap`` apart."""
    patient_window = Window.partitionBy("pat_code").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        patient_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    abnormal_tests = array_distinct(flatten(collect_set("abnormal_tests")))
    return (
        partial_visits_df.withColumn(
            "starts_visit", col("started_at") > max_previous_end + gap
        )
        .withColumn("visit_no", count_if("starts_visit").over(patient_window))
        .groupBy("pat_code", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("n_results").alias("n_results"),
            abnormal_tests.alias("abnormal_tests"),
        )
        .drop("visit_no")
    )
