"""Size checks from query plan statistics, which trigger no job. Unknown sizes count as large."""

from pyspark.sql import DataFrame

from labscreen.sources.scratch import materialize

_UNKNOWN_BYTES = 2**63 - 1


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Whether a table is within a limit, by default ``spark.sql.autoBroadcastJoinThreshold``."""
    return _estimate_plan_bytes(_optimized_plan(df)) <= (
        _broadcast_threshold(df) if max_bytes is None else max_bytes
    )


def sources_fit_broadcast(df: DataFrame) -> bool:
    """Check if the combined size of the sources of ``df`` is within the broadcast threshold."""
    return _estimate_source_bytes(df) <= _broadcast_threshold(df)


def has_larger_sources(df: DataFrame, other: DataFrame) -> bool:
    """Check if the sources of ``df`` have a known size and are larger than those of ``other``."""
    return _estimate_source_bytes(other) < _estimate_source_bytes(df) < _UNKNOWN_BYTES


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, unless its sources are small enough to recompute it cheaply."""
    return df if sources_fit_broadcast(df) else materialize(df)


def _optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))


def _estimate_source_bytes(df: DataFrame) -> int:
    sources = _optimized_plan(df).collectLeaves()
    return sum(_estimate_plan_bytes(sources.apply(i)) for i in range(sources.size()))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
