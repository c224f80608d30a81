"""Versioned reference intervals. A revision replaces both bounds, so null means unbounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    isnotnull,
    isnull,
    lead,
    when,
)

from labscreen.functions.verdicts import fill_null_label, verdict
from labscreen.operators.groups import get_last_per_group, n_rows
from labscreen.operators.screening import classify_results, join_test_catalog

_REVISION_ORDER = ("valid_from", "revision_id")
_REVISED_BOUNDS = {"min_value": "revised_min", "max_value": "revised_max"}


def decode_as_of(decoded: DataFrame, revisions: DataFrame) -> DataFrame:
    """Reclassify decoded rows using the reference interval in effect when the sample was taken.

    Undated rows fall back to ``received_at``. ``revision_id`` is null where the catalog's interval
    still applied. Each row looks up its test's few validity periods, so results are not shuffled.
    """
    event_time = coalesce("taken_at", "received_at")
    has_started = isnull("valid_from") | (col("valid_from") <= event_time)
    not_expired = isnull("valid_until") | (event_time < col("valid_until"))
    joined = join_test_catalog(
        decoded, _build_validity_periods(revisions), "left", bounded_by=revisions
    )
    bounds = {
        name: when(isnull("revision_id"), col(name)).otherwise(col(revised_name))
        for name, revised_name in _REVISED_BOUNDS.items()
    }
    revised = joined.filter(has_started & not_expired).withColumns(bounds)
    return classify_results(revised.select(*decoded.columns, "revision_id"))


def compute_norm_change_impact(decoded: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count results and patients the latest revision would affect, per test and verdict change."""
    latest_revisions = get_last_per_group(
        _get_dated_revisions(revisions), ["an_code"], _REVISION_ORDER
    )
    new_verdict = verdict(*_REVISED_BOUNDS.values())
    return (
        join_test_catalog(decoded, latest_revisions, bounded_by=revisions)
        .withColumns(
            {
                "old_verdict": fill_null_label("verdict"),
                "new_verdict": fill_null_label(new_verdict),
            }
        )
        .filter(col("old_verdict") != col("new_verdict"))
        .groupBy("an_code", "old_verdict", "new_verdict")
        .agg(n_rows(), count_distinct("pat_code").alias("n_patients"))
    )


def _get_dated_revisions(revisions: DataFrame) -> DataFrame:
    return revisions.filter(isnotnull("valid_from")).withColumnsRenamed(_REVISED_BOUNDS)


def _build_validity_periods(revisions: DataFrame) -> DataFrame:
    """Build validity periods covering all time for each revised test. The first has no revision."""
    dated = _get_dated_revisions(revisions)
    periods = dated.unionByName(
        dated.select("an_code").distinct(), allowMissingColumns=True
    )
    window = Window.partitionBy("an_code").orderBy(*_REVISION_ORDER)
    return periods.withColumn("valid_until", lead("valid_from").over(window))
