"""The abnormal results report, its variants, and follow-up worklists for staff."""

from pyspark.sql import DataFrame, SparkSession

from labscreen import schemas
from labscreen.jobs.publishing import REPORT_ORDER, export_report
from labscreen.operators import corrections, follow_up, linking, matrix, screening
from labscreen.operators.repeats import DEDUP_KEY, deduplicate_results
from labscreen.plans.context import Inputs, Workspace
from labscreen.sources.xlsx_writer import DEFAULT_MAX_ROWS, read_export, write_xlsx


def abnormal_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one row per abnormal result for known patients with multiple abnormal results.

    Each row has the phone number, patient name, test and verdict. Returns the exported rows.
    """
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark, output).report_file()
    return export_report(inputs.staged, inputs.catalog, inputs.patients, path).rows


def abnormal_report_distinct_tests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report, excluding patients whose abnormal results are all for the same test."""
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark, output).report_file("distinct_tests")
    return export_report(
        inputs.staged, inputs.catalog, inputs.patients, path, distinct_tests=True
    ).rows


def abnormal_report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from deduplicated results, so duplicates alone cannot flag a patient.

    Duplicates match on patient, test, value and sample time, so retests are kept.
    """
    inputs = Inputs(spark, data_dir)
    deduplicated_df = deduplicate_results(
        inputs.abnormal.select("row_id", *DEDUP_KEY, "test_name", "verdict")
    )
    lines_df = screening.build_report_lines(
        screening.findings(deduplicated_df, "row_id"), inputs.patients
    )
    return lines_df.select(*schemas.REPORT_BY_ID.names)


def report_by_lab(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the report partitioned into one directory per laboratory, and read it back.

    Patients are flagged based on their results across all laboratories.
    """
    inputs = Inputs(spark, data_dir)
    path = Workspace(spark, output).path("report_by_lab")
    lines_df = screening.build_report_lines(
        screening.findings(inputs.decoded, "lab_code"), inputs.patients
    )
    report_df = lines_df.select("lab_code", *schemas.REPORT.names)
    write_xlsx(
        report_df,
        path,
        max_rows=DEFAULT_MAX_ROWS,
        order_by=REPORT_ORDER,
        folder_by="lab_code",
    )
    return read_export(spark, path).drop("workbook", "sheet_row")


def latest_results_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report from the latest result per patient and test, omitting recovered patients."""
    inputs = Inputs(spark, data_dir)
    return follow_up.build_latest_results_report(inputs.decoded, inputs.patients)


def report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report before and after corrections to find patients given outdated results."""
    inputs = Inputs(spark, data_dir)
    return corrections.compute_report_changes(
        inputs.staged, inputs.corrections, inputs.catalog, inputs.patients
    )


def linked_patient_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked patient record with that person's lowest code and record count."""
    return linking.build_patient_groups(
        linking.resolve_person_codes(Inputs(spark, data_dir).links)
    )


def linked_patient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report with each person's linked records merged under their first known record."""
    inputs = Inputs(spark, data_dir)
    person_codes_df = linking.resolve_person_codes(inputs.links)
    return linking.build_person_report_lines(
        inputs.abnormal, inputs.patients, person_codes_df
    )


def suggest_patient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlinked records with the same name and phone, which the report counts separately."""
    inputs = Inputs(spark, data_dir)
    return linking.suggest_links(
        inputs.patients, linking.resolve_person_codes(inputs.links)
    )


def flagged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts for patient codes that meet the report threshold, including unknown codes."""
    return screening.flagged_patients(Inputs(spark, data_dir).abnormal)


def flagged_patients_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``flagged_patients``, but count only distinct tests toward the threshold."""
    return screening.flagged_patients(
        Inputs(spark, data_dir).abnormal, distinct_tests=True
    )


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of patients flagged in the prior load, plus newly flagged ones."""
    inputs = Inputs(spark, data_dir)
    prior_decoded_df = screening.decode_results(inputs.prior_staged, inputs.catalog)
    return follow_up.compute_flag_changes(prior_decoded_df, inputs.decoded)


def patient_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report to one row per patient, so one call covers all their findings."""
    inputs = Inputs(spark, data_dir)
    return follow_up.build_call_list(inputs.abnormal, inputs.patients)


def unreachable_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged patients missing a record or a valid phone, with their latest laboratory."""
    inputs = Inputs(spark, data_dir)
    return follow_up.find_unreachable_patients(inputs.abnormal, inputs.patients)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients and report rows at each threshold from 1 to 10 to estimate the workload."""
    inputs = Inputs(spark, data_dir)
    return follow_up.sweep_thresholds(inputs.abnormal, inputs.patients)


def worst_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by highest and by lowest value per test, to prioritize calls."""
    return follow_up.find_top_deviations(Inputs(spark, data_dir).decoded)


def patient_test_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the latest outcomes as a patient-by-test pivot table and return its non-null cells."""
    inputs = Inputs(spark, data_dir)
    table = Workspace(spark, output).table("matrix")
    table.redefine(matrix.pivot_outcomes(inputs.decoded, inputs.catalog))
    return matrix.unpivot_outcomes(table.read())
