"""Tests that task count scales with input size and tasks avoid unnecessary row buffering."""

from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from labscreen import session
from labscreen.operators.rates import compute_abnormal_rates
from labscreen.streaming import replay
from labscreen.streaming.batches import StreamSettings, for_each_batch
from tests.support.compare import assert_rows
from tests.support.writes import recorded_writes


def test_rates_use_small_tasks_and_count_distinct_patients(spark, out, monkeypatch):
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 10_000, raising=False)
    results_df = spark.range(0, 60_000, 1, 1).selectExpr(
        "nullif(id % 101, 0) AS pat_code",
        "string(id % 3) AS an_code",
        "if(id % 3 > 0, 'blood', NULL) AS panel",
        "double(hash(id)) AS val",
        "string(NULL) AS simpl",
        "string(NULL) AS verdict",
    )
    results_df.write.option("parquet.block.size", 20_000).parquet(out.path("results"))
    stored_df = spark.read.parquet(out.path("results")).withColumn(
        "task", spark_partition_id()
    )
    rates_df = compute_abnormal_rates(
        stored_df.observe(observation := Observation(), F.max("task").alias("last"))
    )
    assert_rows(
        rates_df.select("grain", "n_results", "n_patients"),
        [("test", 20_000, 100)] * 3
        + [("panel", 20_000, 100), ("panel", 40_000, 100), ("all", 60_000, 100)],
    )
    assert observation.get["last"] > 20


def test_replay_batches_are_written_without_sorting(spark):
    with recorded_writes() as writes:
        replay.TableReplayer(spark, min_deliveries=3).of_rows(
            spark.range(90), col("id")
        )
    assert [write.open_files > 3 for write in writes] == [True]


def test_table_with_few_parts_is_written_without_sorting(spark, out):
    df = spark.range(9)
    original_max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    table = out.table("numbers", df.schema)
    with recorded_writes() as writes:
        table.rewrite((), df, expr("string(id % 3)"))
    assert [write.open_files > 3 for write in writes] == [True]
    assert_rows(table.read(["1"]), [(1,), (4,), (7,)])
    assert (
        spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
        == original_max_writers
    )


def test_large_replay_batch_is_read_by_many_small_tasks(spark, out, monkeypatch):
    monkeypatch.setattr(replay, "_MAX_FILE_ROWS", 100, raising=False)
    monkeypatch.setattr(session, "_SMALL_TASK_BYTES", 10_000, raising=False)
    replayer = replay.TableReplayer(spark, min_deliveries=2)
    partition_sizes = []
    stream_df = replayer.of_rows(spark.range(0, 6000, 1, 1), col("id"))

    def record_partition_sizes(batch):
        counts_df = (
            batch.rows.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(n for _, n in counts_df.collect())

    replayer.run(
        lambda: for_each_batch(
            stream_df, StreamSettings(out.path("checkpoint")), record_partition_sizes
        )
    )
    assert sum(partition_sizes) == 6000 and max(partition_sizes) == 100
