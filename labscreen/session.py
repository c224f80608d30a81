"""SparkSession configuration tuned for these jobs. The library also works with any other session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# A stream lists the files of a micro-batch with one task per file, up to this limit.
FILE_LISTING_CONF = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"}

# In a partitioned write, a task sorts all its rows unless it can keep a writer open per partition
# directory. It falls back to sorting the remaining rows once it reaches this many writers.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}

# A result takes about 8 bytes in Parquet but 150 in a sort or hash table, so Spark's default
# 128 MB partition would need gigabytes of memory.
_SMALL_TASK_BYTES = 8 << 20
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# These apply unless the cluster or the caller has set them.
_DEFAULT_CONF = {
    **FILE_LISTING_CONF,
    # Workbooks are a few kilobytes each; the default open cost would limit a task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
}

_STARTUP_CONF = {
    # Recording the Python call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The Spark UI would expose query plans, including patient codes, to anyone who can reach it.
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("labscreen").config(
        map=_STARTUP_CONF | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_small_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap partition size for steps that buffer rows in memory.

    More input then produces more tasks rather than larger ones.
    """
    to_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    sizes = {key: to_bytes(spark.conf.get(key)) for key in _PARTITION_SIZE_KEYS}
    return {key: str(min(size, _SMALL_TASK_BYTES)) for key, size in sizes.items()}


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override a session's SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
