"""Replay stored rows as a stream in arrival order, for backfills or to test a change."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, when
from pyspark.sql.streaming import StreamingQuery

from labscreen.functions.times import epoch_micros
from labscreen.session import (
    FILE_LISTING_CONF,
    CONCURRENT_WRITERS_CONF,
    get_small_partition_conf,
    temporary_settings,
)
from labscreen.sources import files
from labscreen.sources.archive import unpack_workbooks
from labscreen.sources.scratch import scratch_folder
from labscreen.streaming.batches import await_termination

# A row group cannot be split across tasks, and by default Parquet would put many millions of rows in one.
_MIN_FILE_ROWS, _MAX_FILE_ROWS = 50_000, 500_000


class TableReplayer:
    """Splits a table into consecutive, similarly sized deliveries and moves them to an inbox folder.

    Each delivery is capped at roughly ``max_rows``, so larger tables produce more deliveries.
    """

    def __init__(
        self, spark: SparkSession, min_deliveries: int = 3, max_rows: int = 500_000_000
    ):
        self._spark = spark
        self._min_deliveries = min_deliveries
        self._max_rows = max_rows
        self._settings = FILE_LISTING_CONF
        folder = scratch_folder(spark, "replay")
        self._pending = f"{folder}/pending"
        self.inbox = f"{folder}/inbox"
        files.make_folder(spark, self.inbox)

    def of_rows(self, df: DataFrame, arrival: Column | None = None) -> DataFrame:
        """Prepare deliveries of Parquet files and return a streaming DataFrame that reads them.

        ``arrival`` is a numeric column that defines the arrival order. It defaults to ``received_at``.
        """
        n_rows = df.count()
        deliveries_df = df.withColumn("delivery", self._delivery(df, n_rows, arrival))
        # Write at least one file per core for each delivery, unless the files would be too small.
        n_files = (
            self._n_deliveries(n_rows) * self._spark.sparkContext.defaultParallelism
        )
        rows_per_file = min(max(n_rows // n_files, _MIN_FILE_ROWS), _MAX_FILE_ROWS)
        writer = deliveries_df.write.option("maxRecordsPerFile", rows_per_file)
        with temporary_settings(self._spark, CONCURRENT_WRITERS_CONF):
            writer.partitionBy("delivery").parquet(self._pending)
        self._settings = FILE_LISTING_CONF | get_small_partition_conf(self._spark)
        reader = self._spark.readStream.schema(df.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.inbox)

    def of_workbooks(self, workbooks: DataFrame) -> str:
        """Prepare deliveries of xlsx files and return the inbox folder they will be moved to."""
        unpack_workbooks(
            workbooks, self._pending, self._delivery(workbooks, workbooks.count())
        )
        return self.inbox

    def run(self, start: Callable[[], StreamingQuery]) -> None:
        """Move each delivery to the inbox, then run the query from its checkpoint until it stops."""
        for name in files.list_names(self._spark, self._pending):
            if name.startswith(("_", ".")):
                continue
            files.move(self._spark, f"{self._pending}/{name}", f"{self.inbox}/{name}")
            with temporary_settings(self._spark, self._settings):
                await_termination(start())

    def _n_deliveries(self, n_rows: int) -> int:
        return max(self._min_deliveries, math.ceil(n_rows / self._max_rows))

    def _delivery(
        self, df: DataFrame, n_rows: int, arrival: Column | None = None
    ) -> Column:
        arrival = epoch_micros("received_at") if arrival is None else arrival
        n = self._n_deliveries(n_rows)
        probabilities = [i / n for i in range(1, n)]
        upper_bounds = df.select(arrival.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.03 / n
        )

        def build_bucket_expr(low: int, high: int) -> Column:
            if low == high:
                return lit(str(low + 1).zfill(len(str(n))))
            mid = (low + high) // 2
            upper_branch = when(
                arrival > upper_bounds[mid], build_bucket_expr(mid + 1, high)
            )
            return upper_branch.otherwise(build_bucket_expr(low, mid))

        return build_bucket_expr(0, len(upper_bounds))
