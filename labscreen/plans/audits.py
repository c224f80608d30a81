"""Data quality audits: issues in the delivered data and how much is excluded from the report."""

from pyspark.sql import DataFrame, SparkSession

from labscreen import schemas
from labscreen.operators import cleaning, quality, repairs, repeats
from labscreen.plans.context import Inputs, Workspace


def rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each invalid cell with its file, row and rejection reason for senders to review."""
    table = Workspace(spark, output).table("rejected_cells", schemas.REJECTED_CELLS)
    table.replace(cleaning.get_rejected_cells(Inputs(spark, data_dir).checked))
    return table.read()


def unrecognised_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable values by pattern to show which formats are worth supporting."""
    return quality.summarize_unrecognised_values(Inputs(spark, data_dir).checked)


def repair_rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse rejected values with more lenient rules and flag those that were repaired."""
    return repairs.repair_values(Inputs(spark, data_dir).checked)


def file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each type of data quality issue per source file."""
    inputs = Inputs(spark, data_dir)
    return quality.compute_file_quality(inputs.checked, inputs.catalog, inputs.patients)


def lab_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each laboratory's turnaround time for abnormal results, which need follow-up."""
    return quality.compute_lab_turnaround(Inputs(spark, data_dir).decoded)


def screening_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped at each screening step and the rows reported."""
    inputs = Inputs(spark, data_dir)
    return quality.screening_funnel(inputs.checked, inputs.catalog, inputs.patients)


def unknown_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes missing from the test catalog or patient directory, with affected row counts."""
    inputs = Inputs(spark, data_dir)
    return quality.find_unknown_codes(inputs.staged, inputs.catalog, inputs.patients)


def suggest_test_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog code within edit distance 2 of each unknown test code."""
    inputs = Inputs(spark, data_dir)
    return repairs.suggest_test_codes(inputs.staged, inputs.catalog)


def undecided_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find results that appear normal only because they could not be classified, with reasons."""
    return quality.find_unclassified_results(Inputs(spark, data_dir).decoded)


def catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the issues with each catalog entry and the number of results that use its code."""
    inputs = Inputs(spark, data_dir)
    return quality.audit_catalog(inputs.raw, inputs.catalog)


def repeated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate results for the same sample and test, and show whether their values match."""
    return repeats.find_duplicate_results(Inputs(spark, data_dir).staged)


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose rows exactly duplicate an earlier file and would be double-counted."""
    return repeats.find_duplicate_files(Inputs(spark, data_dir).raw)
