"""SparkSession setup for small test datasets, with config overrides and plan inspection."""

import contextlib
import io
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labscreen.operators.skew import MIN_SLICE_ROWS_SETTING
from labscreen.session import build_session
from tests.support.compare import run_sql

# Disable automatic broadcast joins, and treat keys with a few dozen rows as hot keys.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    MIN_SLICE_ROWS_SETTING: "8",
}
# Disable AQE so that it neither coalesces small partitions nor splits skewed ones.
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
}

_SHORT_JOB_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@dataclass(frozen=True)
class DataFolder:
    """A directory of input tables and the Spark config used to query them."""

    name: str
    folder: str
    spark: SparkSession
    settings: Mapping[str, str]

    def run(self, query: Callable[[SparkSession, str], DataFrame]) -> DataFrame:
        """Run a predefined query on the input tables in an isolated session."""
        return query(create_isolated_session(self.spark, self.settings), self.folder)

    def sql(self, statement: str) -> list[tuple]:
        """Run a DuckDB statement on the input tables and return its rows."""
        return run_sql(statement, self.folder)[1]


def start_session(base_dir: Path) -> SparkSession:
    """Start a local session that stores its files in ``base_dir`` and retries failed tasks once."""
    conf = {
        "spark.checkpoint.dir": str(base_dir / "scratch"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "4",
        # A zone with DST exposes any arithmetic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _SHORT_JOB_JVM_OPTIONS,
    }
    spark = build_session("local[*, 2]", conf)
    spark.sparkContext.setLogLevel("FATAL")
    return spark


def create_isolated_session(
    spark: SparkSession, conf: Mapping[str, str]
) -> SparkSession:
    """Create a session with its own config and temporary views."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()
