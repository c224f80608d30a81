"""Idempotent micro-batch processing with ``foreachBatch``."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when
from pyspark.sql.streaming import StreamingQuery

from labscreen.session import temporary_settings
from labscreen.sources.scratch import scratch_scope
from labscreen.sources.tables import ParquetTable

PARTS_PER_MERGE = 16

_PROVISIONAL = "provisional"


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and partition settings for a stream.

    With an ``interval`` such as '5 minutes', the stream keeps running. Without one, it processes
    the available data and stops, which suits scheduled runs.

    ``partitions`` is the number of state and shuffle partitions, and defaults to the session's.
    Every state partition is saved in every batch, and the count is fixed on the stream's first run.
    """

    checkpoint: str
    interval: str | None = None
    partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch and the name of the table part it writes.

    A replayed batch has the same rows and batch ID, so it overwrites the part it wrote before.
    """

    rows: DataFrame
    part: str
    previous_part: str

    def earlier_rows(
        self, table: ParquetTable, groups: Collection[str] = ()
    ) -> DataFrame:
        """Read ungrouped rows and rows in ``groups``, excluding those written by this batch.

        Files of other groups are pruned.
        """
        parts = [name for name in table.parts() if not name.endswith(f"@{self.part}")]
        selected_groups = {"", *groups}
        return table.read(
            {name for name in parts if name.rpartition("@")[0] in selected_groups}
        )

    def store(
        self,
        table: ParquetTable,
        df: DataFrame,
        group: Column | None = None,
        provisional: Column | bool = False,
    ) -> None:
        """Append rows to a table, replacing any output from an earlier attempt at this batch.

        ``provisional`` rows are kept only until the next batch. Each value of ``group`` gets its own
        part. Once a group has enough parts of one generation, they are compacted into one part of
        the next. This keeps both the part count and write amplification low in long-running streams.
        """

        def replace_parts(
            stale_parts: Collection[str],
            new_df: DataFrame,
            name: str,
            is_provisional: Column,
        ) -> None:
            permanent_part = concat(
                lit("" if group is None else group), lit(f"@{name}")
            )
            new_df = new_df.withColumn(
                "_part", when(is_provisional, _PROVISIONAL).otherwise(permanent_part)
            )
            output_df = new_df if group is None else new_df.hint("rebalance", "_part")
            table.rewrite(stale_parts, output_df, col("_part"))

        parts = table.parts()
        batch_parts = {name for name in parts if name.endswith(f"@{self.part}")}
        for generation, parts_to_compact in _find_parts_to_compact(
            parts - batch_parts
        ).items():
            compacted_name = uuid.uuid4().hex + "+" * (generation + 1)
            replace_parts(
                parts_to_compact,
                table.read(parts_to_compact),
                compacted_name,
                lit(False),
            )
        replace_parts(batch_parts | {_PROVISIONAL}, df, self.part, lit(provisional))


def for_each_batch(
    stream_df: DataFrame,
    settings: StreamSettings,
    handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``handler`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint. Another stream, or this one with a new checkpoint,
        # gets a different ID and so cannot overwrite this query's parts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            handler(
                MicroBatch(
                    batch_df, f"{query_id}-{batch_id}", f"{query_id}-{batch_id - 1}"
                )
            )

    checkpoint_path = f"{settings.checkpoint}/progress"
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    # No output here waits for a watermark, so no-data micro-batches are unnecessary.
    query_conf = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}
    if settings.partitions:
        query_conf["spark.sql.shuffle.partitions"] = str(settings.partitions)
    # A query captures the session configuration when it starts.
    with temporary_settings(stream_df.sparkSession, query_conf):
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for a query to terminate, and stop it if the wait is interrupted."""
    try:
        while not query.awaitTermination(timeout=1):
            pass
    finally:
        query.stop()


def _find_parts_to_compact(parts: Collection[str]) -> dict[int, set[str]]:
    """Return the micro-batch parts that are due for compaction, keyed by generation."""
    grouped_parts = defaultdict(set)
    parts_to_compact = defaultdict(set)
    for name in (name for name in parts if "@" in name):
        group, _, suffix = name.rpartition("@")
        grouped_parts[group, suffix.count("+")].add(name)
    for (_, generation), names in grouped_parts.items():
        if len(names) >= PARTS_PER_MERGE:
            parts_to_compact[generation] |= names
    return parts_to_compact
