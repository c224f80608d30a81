"""Apply corrections: laboratory messages that set or withdraw a single result.

For each ``row_id``, the most recently issued valid correction applies, with ties broken by the
highest ``correction_id``. Out-of-order and duplicate messages therefore do not affect the outcome.

A *version* of a result holds its typed values, the correction that supplied them (if any), and a
``withdrawn`` flag.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from labscreen import schemas
from labscreen.operators.cleaning import restore_raw_values, validate_results
from labscreen.operators.columns import conform_to_schema
from labscreen.operators.groups import get_last_per_group
from labscreen.operators.history import running_max, total, with_running_aggregates
from labscreen.operators.screening import decode_results, findings, build_report_lines
from labscreen.sources.scratch import materialize

SET = "set"
WITHDRAW = "withdraw"


def to_initial_versions(
    staged: DataFrame, schema: StructType = schemas.RESULT_VERSIONS
) -> DataFrame:
    """Convert staged rows to initial versions, which any correction supersedes."""
    defaults = {
        "issued_at": lit(None),
        "correction_id": lit(None),
        "withdrawn": lit(False),
    }
    return conform_to_schema(staged.withColumns(defaults), schema)


def get_valid_corrections(validated: DataFrame) -> DataFrame:
    """Return withdrawals and 'set' corrections with parseable values as result versions."""
    valid = validated.filter(isnull(_rejection_reason()))
    flagged = valid.withColumn("withdrawn", col("change_kind") == WITHDRAW)
    return conform_to_schema(flagged, schemas.RESULT_VERSIONS)


def get_invalid_corrections(validated: DataFrame) -> DataFrame:
    """Return deduplicated invalid corrections with their raw values and rejection ``reason``."""
    invalid = validated.withColumn("reason", _rejection_reason()).filter(
        isnotnull("reason")
    )
    return conform_to_schema(
        restore_raw_values(invalid), schemas.INVALID_CORRECTIONS
    ).distinct()


def apply_corrections(versions: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Upsert valid corrections into the current versions, keeping the latest per ``row_id``.

    Only corrected rows are deduplicated. Most rows are uncorrected and can avoid a shuffle when
    there are few corrections.
    """
    is_corrected = isnotnull("correction_id")
    candidates = versions.filter(is_corrected).unionByName(valid_corrections)
    corrected_ids = candidates.select("row_id").distinct()
    uncorrected = versions.filter(~is_corrected).join(corrected_ids, "row_id", "anti")
    return uncorrected.unionByName(get_latest_versions(candidates))


def get_latest_versions(corrected: DataFrame) -> DataFrame:
    """Return the latest corrected version for each ``row_id``."""
    return get_last_per_group(corrected, ["row_id"], ["issued_at", "correction_id"])


def build_result_history(staged: DataFrame, valid_corrections: DataFrame) -> DataFrame:
    """Build an SCD type 2 history: versions numbered from 1, with ``valid_from`` and ``valid_to``.

    The staged row comes first, even if a correction was issued before it arrived. No version starts
    before the previous one, so a validity period may be empty. Only corrected results are sorted.
    """
    initial_schema = StructType(list(schemas.RESULT_VERSIONS)).add(
        "received_at", "timestamp_ntz"
    )
    initial = materialize(
        to_initial_versions(staged, initial_schema).withColumnRenamed(
            "received_at", "known_at"
        )
    )
    null_if_withdrawn = {
        name: when(~col("withdrawn"), col(name)) for name in schemas.STAGED.names
    }
    updates = materialize(
        valid_corrections.withColumns(
            null_if_withdrawn | {"known_at": col("issued_at")}
        ).distinct()
    )
    corrected_ids = updates.select("row_id").distinct()

    order_cols = {
        "corrects": isnotnull("correction_id"),
        "tie": zeroifnull("correction_id"),
    }
    versions = (
        initial.join(corrected_ids, "row_id", "semi")
        .unionByName(updates)
        .withColumns(order_cols)
    )
    aggregates = {"n_before": total(lit(1)), "not_before": running_max(col("known_at"))}
    numbered = materialize(
        with_running_aggregates(
            versions, ["row_id"], ["corrects", "known_at", "tie"], aggregates
        )
        .withColumn("version_no", (col("n_before") + 1).cast("int"))
        .withColumn("valid_from", greatest("known_at", "not_before"))
    )
    end_times = numbered.selectExpr(
        "row_id", "version_no - 1 AS version_no", "valid_from AS valid_to"
    )
    single_version_cols = {"version_no": lit(1), "valid_from": col("known_at")}
    uncorrected = initial.join(corrected_ids, "row_id", "anti").withColumns(
        single_version_cols
    )
    periods = numbered.join(end_times, ["row_id", "version_no"], "left")
    return conform_to_schema(
        periods.unionByName(uncorrected, allowMissingColumns=True),
        schemas.RESULT_HISTORY,
    )


def get_active_results(versions: DataFrame) -> DataFrame:
    """Return results that are not withdrawn, with their ``correction_id`` (null if uncorrected)."""
    return versions.filter(~col("withdrawn")).select(*schemas.STAGED_CORRECTED.names)


def compute_report_changes(
    staged: DataFrame, corrections: DataFrame, catalog: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return report lines 'added', 'removed' or 'altered' by corrections, keyed by ``row_id``.

    An uncorrected result is also added or removed when its patient crosses the threshold. Staged
    rows are scanned once: the new abnormal rows are derived from the old ones and the corrections.
    """
    old_findings = findings(decode_results(staged, catalog), "row_id", "val", "simpl")
    versions = apply_corrections(
        to_initial_versions(old_findings),
        get_valid_corrections(validate_results(corrections)),
    )
    new_findings = findings(
        decode_results(get_active_results(versions), catalog), "row_id"
    )
    line = struct("pat_code", "an_code", "verdict")
    old_report = build_report_lines(old_findings, patients).select(
        "row_id", line.alias("old")
    )
    new_report = build_report_lines(new_findings, patients).select(
        "row_id", line.alias("new")
    )
    changed = old_report.join(new_report, "row_id", "full").filter(
        ~equal_null("old", "new")
    )
    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("altered")
    )
    return changed.select(
        "row_id",
        change_type.alias("line_change"),
        coalesce("new.pat_code", "old.pat_code").alias("pat_code"),
        coalesce("new.an_code", "old.an_code").alias("an_code"),
        col("old.verdict").alias("old_verdict"),
        col("new.verdict").alias("new_verdict"),
    )


def _rejection_reason() -> Column:
    """Return the rejection reason for a validated correction, or null if it is valid."""
    kind = col("change_kind")
    field_error = coalesce(
        concat(lit("pat_code_"), "pat_code_fault"), concat(lit("val_"), "val_fault")
    )
    return (
        when(kind == SET, field_error)
        .when(kind == WITHDRAW, None)
        .otherwise("unknown_kind")
    )
